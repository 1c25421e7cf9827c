import pyarrow as pa
import pytest
from pyspark.sql.functions import length, lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """key row doc lines line cut site node group root weight text_hash score kept toxic spans parts count
    example_id item_id n_words n_tokens component_id category position _tag _place""".split()


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a DataFrame from (doc_id, text, lang, source) tuples.

    Extra columns are added to expose column name collisions.
    """

    def build_documents(*rows: tuple, partitions: int = 2):
        schema = pa.schema(
            {
                "doc_id": pa.int64(),
                "text": pa.string(),
                "lang": pa.string(),
                "source": pa.string(),
            }
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        docs = (
            spark.createDataFrame(table)
            .repartition(partitions)
            .withColumn("n_chars", length("text").cast("long"))
        )
        return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))

    return build_documents


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    return str(data_root / "sf0.01")
