import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from metricloom.llm.tables import DOCUMENT_COLUMNS
from tests.llm.corpus import EDGE_CASE_TEXTS, token_checksum, text, token_ids

ITEM_LINES = [text("first", 12), text("middle", 30), text("last", 9)]


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": ["\n".join(ITEM_LINES)]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, documents, folder):
    bodies = {n: text(n, 40) for n in range(12)}
    rows = [
        (n, f"{ITEM_LINES[1]}\n{body}", "aa", f"site {n}") for n, body in bodies.items()
    ]
    rows += [
        (20, "12 345 !", "aa", "site 0"),
        (21, "только другие буквы", None, "site 0"),
        (22, ITEM_LINES[1], "aa", "site 0"),
        # Doc 23 is a near-duplicate only after the shared line is removed; doc 24's benchmark leak is mostly that line.
        (23, f"{bodies[3]} more", "aa", "site 0"),
        (24, "\n".join([text(24, 40), *ITEM_LINES]), "aa", "site 0"),
    ]
    documents(*rows).write.parquet(f"{folder}/documents.parquet")
    segments = corpus_pipeline.run(spark, folder).select("doc_id", "ids_crc32")
    assert sorted(segments.collect()) == [
        (n, token_checksum(token_ids(body) + [1])) for n, body in bodies.items()
    ]


def test_line_dedup_keeps_one_copy_of_syndicated_article(spark, documents, folder):
    article = f"{text('opening', 20)}\n{text('body', 60)}"
    docs = documents(*((n, article, "aa", f"site {n}") for n in range(12)))
    assert corpus_pipeline.strip_boilerplate(spark, docs, folder).select(
        "doc_id", "text"
    ).collect() == [(0, article)]


@pytest.mark.parametrize("sites", [3, 12])
def test_drops_benchmark_leaks_with_short_outer_lines_regardless_of_site_count(
    spark, documents, tmp_path, sites
):
    item = "\n".join([text("first", 4), text("middle", 30), text("last", 3)])
    folder = str(tmp_path)
    benchmark = pa.table({"item_id": [1, 2, 3], "text": [item, None, "\n \n\n"]})
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    contaminated = [
        (n, f"{text(n, 40)} {item} {text(100 + n, 40)}", "aa", f"site {n}")
        for n in range(sites)
    ]
    docs = corpus_pipeline.strip_boilerplate(
        spark, documents(*contaminated, (50, text(50, 40), "aa", "site 0")), folder
    )
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).select(
        "doc_id"
    ).collect() == [(50,)]


@pytest.mark.parametrize(
    ("name", "remaining"),
    [
        ("language_id", 3),
        ("line_dedup", 6),
        ("near_dedup", 4),
        ("decontamination", 6),
        ("packing", 6),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_table(
    spark, documents, folder, name, remaining
):
    stage = dict(corpus_pipeline.STAGES)[name]
    long_text = text("long", 30_000)
    docs = documents(
        *enumerate(EDGE_CASE_TEXTS[:3]),
        (None, text(1, 20), None, "a"),
        *[(5, long_text, "aa", None)] * 2,
    )
    # The invalid UTF-8 byte is synthetic test data.
    docs = docs.withColumn(
        "text", expr("if(doc_id = 5, concat(text, string(X'FF')), text)")
    )
    result = stage(spark, docs, folder)
    if name == "packing":
        result = result.filter("start = 0")
    else:
        assert result.dtypes == docs.select(DOCUMENT_COLUMNS).dtypes
    assert result.count() == remaining
    assert stage(spark, documents(), folder).collect() == []


def test_language_filter_keeps_texts_with_letters_when_corpus_is_unlabelled(
    spark, documents, folder
):
    filtered = corpus_pipeline.keep_known_languages(
        spark, documents((1, "été"), (2, "42"), (3, None)), folder
    )
    assert filtered.select("doc_id").collect() == [(1,)]
