"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory. Its output is written as Parquet to
the shared checkpoint directory and read back as the next stage's `docs`. All stages except the last return the
`documents` schema; extra columns are ignored, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from metricloom.llm import decontamination, language, line_dedup, near_dedup
from metricloom.llm.queries import list_packed_documents
from metricloom.llm.tables import DOCUMENT_COLUMNS, read_table, checkpoint_to_storage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the `lang` column and keep documents written mostly in a known language.

    Texts that are null, empty or have no letters are dropped. A row's own `lang` is not used to classify it and may
    be null. Rows with a null or duplicate id get no special handling. If no row has a `lang` to train on, all texts
    containing a letter are kept.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    model = language.fit_language_model(docs)
    return (
        language.filter_languages(docs, model)
        if model.languages
        else docs.filter(col("text").rlike(r"\p{L}"))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources and recompute `n_chars`.

    One copy of an article syndicated across many sources is kept. Any other document is dropped only if it is
    entirely boilerplate. Null texts, null sources and duplicate rows are kept.
    """
    cleaned = line_dedup.remove_boilerplate(
        docs.select(DOCUMENT_COLUMNS), keep_originals=True
    )
    remaining = cleaned.filter((col("removed_lines") == 0) | col("text").rlike(r"\S"))
    return remaining.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold.

    Null and empty texts never match and are kept. Duplicate ids are reduced to one row, and null ids are dropped.
    """
    return near_dedup.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, one of its long lines, or its first and last lines consecutively.

    Earlier stages may have removed an item's other lines. Null and empty texts are kept. Rows with a null or
    duplicate id are checked independently, each on its own text.
    """
    benchmark = decontamination.with_long_lines(read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs.select(DOCUMENT_COLUMNS), benchmark)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and list the segments. Null or empty text yields only the EOS token."""
    return list_packed_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir), name)
    return docs
