"""Read and write a tokenized corpus as flat binary files that training jobs can memory-map.

A corpus folder contains one shard per range of document ids. All numbers are little-endian.

    <name>.bin        concatenated token ids of the shard's documents, as unsigned integers
    <name>.idx        64-bit token offsets: the start of each document, followed by the end of the last one
    <name>.ids        the 64-bit id of each document
    manifest.parquet  the valid shards in order, each with its token dtype, counts, and `base` offset

`base` is the total token count of all preceding shards, so the shards can be addressed as one array. Each task attempt
uses a unique file name and the manifest is written last, so orphaned files from failed or retried tasks are never read.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from metricloom.llm.arrays import as_binary, chunk_slices, split_text_batches
from metricloom.llm.encoder import Encoder, BroadcastEncoder
from metricloom.llm.tables import select_id_and_text

SHARD_SCHEMA = (
    "shard BIGINT, name STRING, dtype STRING, n_documents BIGINT, n_tokens BIGINT"
)
TOKENS_PER_BATCH = 2 * 1024 * 1024


@dataclass(frozen=True)
class Shard:
    """Random access to one shard: document `doc_ids[i]` is `tokens[offsets[i]:offsets[i + 1]]`."""

    tokens: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray

    @classmethod
    def open(cls, folder: str, name: str, dtype: str) -> "Shard":
        """Open a shard. Local files are memory-mapped; remote files are read into memory."""
        filesystem, path = _resolve(folder)

        def load_array(suffix: str, array_dtype: str) -> np.ndarray:
            if isinstance(filesystem, fs.LocalFileSystem):
                return np.memmap(f"{path}/{name}.{suffix}", array_dtype, "r")
            with filesystem.open_input_file(f"{path}/{name}.{suffix}") as source:
                return np.frombuffer(source.read_buffer(), array_dtype)

        return cls(
            load_array("bin", dtype), load_array("idx", "<i8"), load_array("ids", "<i8")
        )


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int
) -> None:
    """Tokenize each text, append `end_id`, and write the corpus in ascending `doc_id` order to a new shared `folder`.

    Token ids use 16 bits if the vocabulary fits, otherwise 32. Null or empty text is encoded as just `end_id`. Rows
    with duplicate `doc_id` values are all written, in deterministic order. Null ids cannot be ordered and are dropped.
    """
    spark = docs.sparkSession
    encoder, folder = BroadcastEncoder(spark, tokenizer), _qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_batches = split_text_batches(batches)
        if (first_batch := next(text_batches, None)) is not None:
            yield pa.RecordBatch.from_pylist(
                [
                    _write_shard(
                        chain([first_batch], text_batches),
                        folder,
                        encoder.get(),
                        end_id,
                    )
                ]
            )

    sort_cols = ["doc_id", "text_hash"]
    rows = select_id_and_text(docs, xxhash64("text").alias("text_hash")).filter(
        "doc_id IS NOT NULL"
    )
    shards = (
        rows.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(write_partition, SHARD_SCHEMA)
    )
    # There is only one row per partition, so the prefix sum can safely run in a single task.
    base = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("base", base).write.parquet(f"{folder}/manifest.parquet")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{SHARD_SCHEMA}, base BIGINT").parquet(
        f"{folder}/manifest.parquet"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: `doc_id`, global token offset `start`, `n_tokens`, and `ids` as 32-bit binary."""
    folder = _qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = Shard.open(folder, entry["name"], entry["dtype"])
            actual_sizes = len(shard.tokens), len(shard.offsets) - 1, len(shard.doc_ids)
            if actual_sizes != (
                entry["n_tokens"],
                entry["n_documents"],
                entry["n_documents"],
            ):
                raise ValueError(
                    f"{entry['name']} does not have the size that the manifest states"
                )
            for doc_slice in chunk_slices(np.diff(shard.offsets), TOKENS_PER_BATCH):
                offsets = np.array(shard.offsets[doc_slice.start : doc_slice.stop + 1])
                token_ids = as_binary(
                    shard.tokens[offsets[0] : offsets[-1]].astype("<u4"),
                    offsets - offsets[0],
                )
                columns = [
                    np.array(shard.doc_ids[doc_slice]),
                    entry["base"] + offsets[:-1],
                    np.diff(offsets),
                    token_ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    manifest = read_manifest(spark, folder)
    shards = manifest.repartition(max(manifest.count(), 1))
    return shards.mapInArrow(
        read_shards, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, encoder: Encoder, end_id: int
) -> dict:
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
    dtype = (
        "<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 2**16 else "<u4"
    )
    filesystem, path = _resolve(folder)
    filesystem.create_dir(path)
    n_documents = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{path}/{name}.bin") as tokens_file,
        filesystem.open_output_stream(f"{path}/{name}.idx") as offsets_file,
        filesystem.open_output_stream(f"{path}/{name}.ids") as doc_ids_file,
    ):
        offsets_file.write(np.zeros(1, "<i8"))
        for batch in batches:
            token_ids, offsets = encoder.encode(batch["text"], end_id)
            tokens_file.write(token_ids.astype(dtype))
            offsets_file.write((n_tokens + offsets[1:]).astype("<i8"))
            doc_ids_file.write(batch["doc_id"].to_numpy().astype("<i8"))
            n_documents, n_tokens = n_documents + len(batch), n_tokens + len(token_ids)
    return {
        "shard": shard_id,
        "name": name,
        "dtype": dtype,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Qualify `folder` with the file system scheme Spark would use, so tasks do not mistake it for a local path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def _resolve(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith(("file:", "/")):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))
