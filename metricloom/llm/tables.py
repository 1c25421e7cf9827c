"""Corpus table schemas and DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, pmod, struct, xxhash64

from metricloom.session import make_unique_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_ROWS_PER_FILE = 25_000


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{corpus_dir}/{table}.parquet")


def checkpoint_to_storage(
    df: DataFrame, name: str, expected_rows: int | None = None
) -> DataFrame:
    """Write `df` to shared storage and read it back, so it survives executor loss and has size statistics.

    `expected_rows` is a rough upper bound, used to coalesce small tables and avoid one file per shuffle partition.
    """
    path = make_unique_path(df.sparkSession, name)
    (
        df
        if expected_rows is None
        else df.coalesce(expected_rows // MIN_ROWS_PER_FILE + 1)
    ).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def valid_text(name: str = "text") -> Column:
    """Replace invalid UTF-8 bytes in a text column with U+FFFD. Spark tolerates them, but Arrow does not."""
    return make_valid_utf8(col(name).cast("string")).alias(name)


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), valid_text(), *extra_columns)


def row_key(docs: DataFrame) -> Column:
    """Build a non-null join key for `docs` that distinguishes different texts with duplicate or null ids."""
    return struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )


def uniform_hash(*columns: str) -> Column:
    """Hash `columns` to a uniform value in [0, 1), so sampling is deterministic across retries."""
    return pmod(xxhash64(lit("draw"), *columns), lit(2**52)) / 2**52


def sample_by_hash(df: DataFrame, sample_size: int, *columns: str) -> DataFrame:
    """Sample about `sample_size` rows across `df` by hashing `columns`, or return all rows if `df` is no larger."""
    row_count = df.count()
    return (
        df
        if row_count <= sample_size
        else df.filter(uniform_hash(*columns) < sample_size / row_count)
    )
