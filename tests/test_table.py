import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from metricloom.sinks import table as tables
from metricloom.sinks.table import Table


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "key INT, value INT")


def test_upserts_and_deletes_match_reference_dict_across_compactions(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "PARTS_PER_GENERATION", 3)
    rng, expected = random.Random(0), {}
    for step in range(14):
        changes = {key: [step] * rng.randrange(3) for key in rng.sample(range(8), 3)}
        expected |= changes
        updates_df = rows(
            *((key, value) for key, values in changes.items() for value in values)
        )
        Table(spark, tmp_path, ["key"]).upsert(
            updates_df, covering=rows(*((key, 0) for key in changes))
        )
        stored_df = Table(spark, tmp_path).read()
        assert sorted(stored_df.collect()) == sorted(
            (key, value) for key, values in expected.items() for value in values
        )
    assert len({file.rpartition("/")[0] for file in stored_df.inputFiles()}) == 4


def test_failed_write_leaves_table_unchanged(spark, rows, tmp_path):
    Table(spark, tmp_path).append(rows((1, 1)), batch="first")
    with pytest.raises(PySparkException):
        Table(spark, tmp_path).append(
            rows((2, 1), (3, 0)).selectExpr("key", "int(1 / value) AS value"),
            batch="second",
        )
    table = Table(spark, tmp_path)
    assert (table.read().collect(), table.batches, len(table.unused_folders())) == (
        [(1, 1)],
        {"first"},
        1,
    )


def test_replace_does_not_delete_existing_files(spark, rows, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    table = Table(spark, tmp_path, partition_by=["value"])
    previous_df = table.replace(rows((1, 1)))
    table.replace(rows())
    assert (table.read().collect(), previous_df.collect()) == ([], [(1, 1)])
    assert (tmp_path / "notes.txt").exists()


def test_rejects_concurrent_writer(spark, rows, tmp_path):
    first_writer = Table(spark, tmp_path)
    second_writer = Table(spark, tmp_path)
    first_writer.append(rows((1, 1)))
    with pytest.raises(RuntimeError):
        second_writer.append(rows((2, 2)))
    assert Table(spark, tmp_path).read().collect() == [(1, 1)]


def test_read_raises_before_first_write(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_direct_parquet_reads_exclude_replaced_rows(spark, rows, tmp_path):
    table = Table(spark, tmp_path, ["key"])
    table.upsert(rows((1, 1), (2, 1)))
    table.upsert(rows((1, 2)))
    assert spark.read.schema("key INT, value INT").parquet(str(tmp_path)).isEmpty()
    assert sorted(spark.read.parquet(*table.plain_folders()).collect()) == [
        (1, 2),
        (2, 1),
    ]


def test_matching_prunes_unrelated_buckets(spark, rows, tmp_path):
    table = Table(spark, tmp_path, ["key"], bucket=col("key") % 3)
    table.upsert(rows(*((key, 0) for key in range(9))))
    table.upsert(rows((1, 1), (2, 1)), covering=rows((4, 0)))
    for file in tmp_path.glob("_data/*/_bucket=[02]/*.parquet"):
        file.write_bytes(b"deliberately unreadable")
    assert sorted(
        table.matching(rows((1, 0), (4, 0), (7, 0), (10, 0)), ["key"]).collect()
    ) == [(1, 1), (7, 0)]
