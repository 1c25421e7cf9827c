"""Predefined queries that take a Spark session and a corpus directory and apply one operator to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, avg, coalesce, col, crc32, expr, lit

from metricloom.llm import (
    decontamination,
    language,
    licenses,
    line_dedup,
    near_dedup,
    packing,
    quality,
    token_files,
    toxicity,
)
from metricloom.llm.tables import read_table
from metricloom.session import make_unique_path

TOKENIZER = "word_bpe_49k.json"
QUALITY_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def held_out() -> Column:
    """Return a predicate for the roughly 25% of documents held out from training for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item and report the closest match."""
    docs = read_table(spark, corpus_dir, "documents")
    benchmark = read_table(spark, corpus_dir, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark)


def boilerplate_removed(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources from each document."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.remove_boilerplate(docs)


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the one to keep in each group."""
    return near_dedup.near_duplicates(
        read_table(spark, corpus_dir, "documents"), near_dedup.MinHash(shingle_words=4)
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity, using the training split's labels for toxic examples and the class prior."""
    docs = read_table(spark, corpus_dir, "documents")
    labels = read_table(spark, corpus_dir, "labels").filter(~held_out())
    prior = labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0
    model = toxicity.fit_toxicity_model(
        docs.filter(~held_out()), labels.filter("toxic = 1"), prior
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    quality_df = quality.evaluate_quality(
        read_table(spark, corpus_dir, "documents"), report=QUALITY_MEASURES
    )
    base_failed = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed"
    return quality_df.selectExpr("doc_id", *QUALITY_MEASURES, base_failed, "kept")


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's primary language and its language spans, formatted as `language:start-end`."""
    docs = read_table(spark, corpus_dir, "documents")
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out()))
    )
    spans = expr(
        "array_join(transform(spans, span -> concat(span.lang, ':', span.start, '-', span.end)), ' ')"
    )
    return predictions.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        spans.alias("spans"),
    )


def token_file_listing(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the corpus to binary token files and read back each document's offset, token count and checksum."""
    output_dir = make_unique_path(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, corpus_dir, "documents"), output_dir, TOKENIZER, end_id=2
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def list_packed_documents(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 2,048-token sequences and return the location of each document piece."""
    pieces = packing.piece_listing(
        packing.pack_examples(packing.document_examples(docs), TOKENIZER, end_id=1)
    )
    return pieces.withColumnsRenamed(
        {"example_id": "doc_id", "example_tokens": "doc_tokens"}
    )


def packed_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return the location of each document piece."""
    return list_packed_documents(read_table(spark, corpus_dir, "documents"))


def packed_conversations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack conversations with at most 8 segments and 1,280 assistant tokens per sequence, and list the pieces."""
    examples = packing.conversation_examples(
        read_table(spark, corpus_dir, "conversations")
    )
    sequences = packing.pack_examples(
        examples,
        TOKENIZER,
        1,
        packing.SequenceLimits(2048, segments=8, loss_tokens=1280),
    )
    return packing.piece_listing(sequences).withColumnRenamed("example_id", "conv_id")


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's licenses, their restrictiveness, and the ids of the matched reference sentences."""
    licenses_df = licenses.scan_licenses(read_table(spark, corpus_dir, "documents"))
    return licenses_df.withColumns(
        {name: array_join(name, " ") for name in ("licenses", "sentence_ids")}
    )
