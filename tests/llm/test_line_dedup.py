import re
from collections import Counter

import duckdb
import pyarrow as pa

from metricloom.llm.line_dedup import hash_lines, remove_boilerplate, frequent_lines
from metricloom.llm.queries import boilerplate_removed
from metricloom.llm.statements import (
    BOILERPLATE_REMOVED,
    BOILERPLATE_REMOVED_OUTSIDE_ORIGINALS,
)
from metricloom.llm.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, text


def run_corpus_sql(corpus: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
        return conn.sql(statement).to_arrow_table()


def test_boilerplate_removal_matches_reference_sql(spark, corpus):
    expected = run_corpus_sql(corpus, BOILERPLATE_REMOVED)
    assert sum(expected["removed_lines"].to_pylist()) > 100
    assert_same_rows(boilerplate_removed(spark, corpus), expected)


def test_keep_originals_matches_reference_sql(spark, corpus):
    cleaned = remove_boilerplate(
        read_table(spark, corpus, "documents"), keep_originals=True
    )
    expected = run_corpus_sql(corpus, BOILERPLATE_REMOVED_OUTSIDE_ORIGINALS)
    assert_same_rows(cleaned.select(expected.column_names), expected)


def test_boilerplate_detection_depends_only_on_distinct_site_count(documents):
    cases = [
        (1, "Home\nmine\n\n Home\r\nown", "a", "mine\n\nown", 2),
        (1, "Home\nmine\n\n Home\r\nown", "a", "mine\n\nown", 2),
        (1, "own\nHome", "a", "own", 1),
        (None, "Home", "b", "", 1),
        (3, "\npair\nHome\nhome\n", "c", "\npair\nhome\n", 1),
        (4, "pair\n", "b", "pair\n", 0),
        (5, "pair\nHome", None, "pair", 1),
        (6, "long\nHome\n" * 40_000, "a", "long\n" * 40_000, 40_000),
        *((7, edge_case, "a", edge_case, 0) for edge_case in EDGE_CASE_TEXTS),
    ]
    docs = documents(
        *((doc_id, before, None, site) for doc_id, before, site, _, _ in cases)
    )
    cleaned = remove_boilerplate(docs, min_sites=3).where(
        "text IS DISTINCT FROM 'filtered out'"
    )
    assert cleaned.columns == [*docs.columns, "removed_lines"]
    expected = [
        (doc_id, after, removed, "mine") for doc_id, _, _, after, removed in cases
    ]
    assert Counter(
        cleaned.select("doc_id", "text", "removed_lines", "cut").collect()
    ) == Counter(expected)


def test_keep_originals_preserves_first_copy_of_syndicated_article(documents):
    article = f"Title\n{text('article', 30)}"
    unique_text = text("own", 45)
    cases = [
        (None, article, "a", "", 2),
        (7, f"From b\n{article}", "b", f"From b\n{article}", 0),
        (7, f"From b\n{article}", "b", f"From b\n{article}", 0),
        (8, f"From c\n{article}\nHome", "c", "From c\nHome", 2),
        (9, f"{article}\nHome", None, "", 3),
        # A document that only quotes the article does not count as a copy, even if its row is duplicated.
        *[(1, f"{unique_text}\n{article}\nHome", "a", unique_text, 3)] * 3,
        (2, "Home\nwritten here", "b", "written here", 1),
        *((3, edge_case, "a", edge_case, 0) for edge_case in EDGE_CASE_TEXTS),
    ]
    docs = documents(
        *((doc_id, before, None, site) for doc_id, before, site, _, _ in cases)
    )
    cleaned = remove_boilerplate(docs, min_sites=3, keep_originals=True).select(
        "doc_id", "text", "removed_lines"
    )
    assert Counter(cleaned.collect()) == Counter(
        (doc_id, after, removed) for doc_id, _, _, after, removed in cases
    )


def test_low_precision_sketches_use_exact_counts_only_near_threshold(spark):
    site_counts = [10, 100, *range(290, 311), 1500]
    text_expr = f"array_join(filter(array({', '.join(map(str, site_counts))}), spread -> id < spread), '\n')"
    docs = spark.range(1500).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", "string(id) AS source"
    )
    rows = frequent_lines(hash_lines(docs), min_sites=300, sketch_bits=7).collect()
    assert sorted(row.n_sites for row in rows if row.exact) == list(range(300, 311))
    assert [row.n_sites > 1000 for row in rows if not row.exact] == [True]


def test_handles_empty_table_and_uses_no_python_udfs(spark, documents, capsys):
    assert remove_boilerplate(documents()).collect() == []
    docs = spark.range(3).selectExpr("id AS doc_id", "'a' AS text", "'s' AS source")
    hash_lines(docs).explain()
    remove_boilerplate(docs).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
