"""Pack examples into training sequences subject to three limits: tokens, segments and loss tokens.

Implements vector bin packing with the dot-product heuristic (Panigrahy et al., "Heuristics for Vector Bin Packing",
2011). Among the pieces that fit, each step adds the one whose demand has the largest normalized dot product with
the sequence's remaining capacity. Each task packs its own partition from a bounded pool, so neither text nor
tokens are shuffled.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    transform,
)

from metricloom.llm.arrays import (
    as_binary,
    as_lists,
    as_structs,
    sizes_to_offsets,
    byte_lengths,
    list_sums,
    chunk_slices,
)
from metricloom.llm.encoder import Encoder, BroadcastEncoder
from metricloom.llm.tables import valid_text
from metricloom.operators.skew import first_per_key

SEQUENCE_SCHEMA = """
    sequence_id BIGINT, n_tokens BIGINT, loss_tokens BIGINT, input_ids BINARY, loss_mask BINARY,
    pieces ARRAY<STRUCT<example_id: BIGINT, start: BIGINT, length: BIGINT, example_tokens: BIGINT, offset: BIGINT>>"""
# A sequence is complete once it reaches this fraction of any limit. Underfilled sequences may be repacked.
MIN_FILL_RATIO = 0.995
SEQUENCES_PER_BATCH = 256


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


class Piece(NamedTuple):
    example_id: int | None
    start: int
    example_tokens: int
    ids: np.ndarray
    loss_mask: np.ndarray

    @property
    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, np.count_nonzero(self.loss_mask)


def document_examples(docs: DataFrame) -> DataFrame:
    """Convert each document to a single-part example in which every token contributes to the loss."""
    part = struct(valid_text(), lit(True).alias("trained"))
    return docs.select(col("doc_id").alias("example_id"), array(part).alias("parts"))


def conversation_examples(
    turns: DataFrame, trained_role: str = "assistant", max_turns: int = 512
) -> DataFrame:
    """Convert conversations to examples with one part per turn. Only `trained_role` turns contribute to the loss.

    Long conversations are split every `max_turns` turn numbers into examples that share an id. Rows are deduplicated
    on `conv_id` and `turn`, keeping the first by role and text. A null turn number sorts first.
    """
    deduplicated = first_per_key(
        turns.select("conv_id", "turn", "role", "text"),
        ["conv_id", "turn"],
        "role",
        "text",
    )
    turn = struct(
        "turn", valid_text(), col("role").eqNullSafe(trained_role).alias("trained")
    )
    chunks = deduplicated.groupBy(
        col("conv_id").alias("example_id"), expr(f"coalesce(turn, 0) div {max_turns}")
    )
    parts = transform(
        sort_array(collect_list(turn)), lambda part: part.dropFields("turn")
    )
    return chunks.agg(parts.alias("parts")).select("example_id", "parts")


def pack_examples(
    examples: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    pad_id: int = 0,
    pool: int = 2048,
) -> DataFrame:
    """Tokenize and pack `examples` (`example_id`, and `parts` of `text` and `trained`) into one row per sequence.

    Every part ends with `end_id`. An example is split only if it exceeds a limit on its own. `input_ids` holds
    little-endian 32-bit ids, padded to `limits.tokens` unless the token count is a power of two. `loss_mask` holds
    one byte per id. `pieces` maps each example's token range to its offset in the sequence. `pool` is the number of
    candidate pieces a task packs from. Sequence ids are unique and stable across task retries, but not consecutive.

    Null text is treated as empty and a null `trained` as false. An example without parts has no tokens. Rows with
    null or duplicate ids are packed too. Ties between pieces are broken in favour of the earliest.
    """
    encoder = BroadcastEncoder(examples.sparkSession, tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            piece
            for batch in batches
            for piece in _encode_pieces(batch, encoder.get(), end_id, limits)
        )
        next_id = TaskContext.get().partitionId() << 32
        for sequences in batched(
            _pack_sequences(pieces, limits, pool), SEQUENCES_PER_BATCH
        ):
            yield _to_record_batch(sequences, next_id, limits, pad_id)
            next_id += len(sequences)

    input_df = examples.select(col("example_id").cast("long"), "parts")
    return input_df.sortWithinPartitions("example_id", "parts").mapInArrow(
        pack_partition, SEQUENCE_SCHEMA
    )


def piece_listing(sequences: DataFrame) -> DataFrame:
    """Return one row per packed piece, with the CRC-32 of its slice of `input_ids`."""
    checksum = "crc32(substring(input_ids, 4 * piece.offset + 1, 4 * piece.length))"
    explode_expr = f"inline(transform(pieces, piece -> named_struct('piece', piece, 'ids_crc32', {checksum})))"
    return sequences.selectExpr("sequence_id", explode_expr).select(
        "piece.example_id",
        "piece.start",
        "piece.length",
        "ids_crc32",
        "piece.example_tokens",
        "sequence_id",
        "piece.offset",
    )


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Assign the rows of `demands` to bins using the dot-product heuristic. Each row must fit in an empty bin."""
    unassigned = np.ones(len(demands), bool)
    columns = np.ascontiguousarray(demands.T)
    bins = []
    while len(candidates := np.flatnonzero(unassigned)):
        remaining = capacity[:, None]
        selected = []
        candidate_demands = columns.take(candidates, axis=1)
        while len(candidates):
            best = (
                (candidate_demands * (remaining / capacity[:, None] ** 2))
                .sum(axis=0)
                .argmax()
            )
            selected.append(int(candidates[best]))
            remaining = remaining - candidate_demands[:, best, None]
            fits = (candidate_demands <= remaining).all(axis=0)
            fits[best] = False
            candidates = candidates[fits]
            candidate_demands = candidate_demands.compress(fits, axis=1)
        unassigned[selected] = False
        bins.append(selected)
    return bins


def _encode_pieces(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int, limits: SequenceLimits
) -> Iterator[Piece]:
    part_counts = batch["parts"].value_lengths().fill_null(0).to_numpy()
    sizes = list_sums(
        byte_lengths(batch["parts"].flatten().field("text")),
        sizes_to_offsets(part_counts),
    )
    for row_slice in chunk_slices(sizes):
        parts = batch["parts"][row_slice].flatten()
        ids, part_bounds = encoder.encode(parts.field("text"), end_id)
        loss_mask = np.repeat(
            parts.field("trained").fill_null(False).to_numpy(False),
            np.diff(part_bounds),
        )
        bounds = part_bounds[sizes_to_offsets(part_counts[row_slice])].tolist()
        for example_id, first, end in zip(
            batch["example_id"][row_slice].to_pylist(), bounds, bounds[1:]
        ):
            start = first
            while start < end:
                stop = min(end, start + limits.tokens)
                if np.count_nonzero(loss_mask[start:stop]) > limits.loss_tokens:
                    stop = start + int(
                        np.flatnonzero(loss_mask[start:stop])[limits.loss_tokens]
                    )
                yield Piece(
                    example_id,
                    start - first,
                    end - first,
                    ids[start:stop].copy(),
                    loss_mask[start:stop].copy(),
                )
                start = stop


def _pack_sequences(
    pieces: Iterator[Piece], limits: SequenceLimits, pool_size: int
) -> Iterator[list[Piece]]:
    """Pack one pool at a time, carrying the least-filled sequences (up to half a pool) over for repacking."""
    capacity, underfilled = np.array(astuple(limits)), []
    for new_pieces in batched(pieces, pool_size):
        pool = [piece for sequence in underfilled for piece in sequence] + list(
            new_pieces
        )
        demands = np.array([piece.demand for piece in pool])
        bins = pack_bins(demands, capacity)
        usage = np.add.reduceat(
            demands[np.concatenate(bins)],
            sizes_to_offsets([len(indices) for indices in bins])[:-1],
        )
        underfilled, piece_count = [], 0
        for fill_ratio, indices in sorted(
            zip((usage / capacity).max(axis=1).tolist(), bins)
        ):
            sequence = [pool[index] for index in indices]
            piece_count += len(indices)
            if fill_ratio < MIN_FILL_RATIO and piece_count <= pool_size // 2:
                underfilled.append(sequence)
            else:
                yield sequence
    yield from underfilled


def _to_record_batch(
    sequences: tuple[list[Piece], ...],
    first_id: int,
    limits: SequenceLimits,
    pad_id: int,
) -> pa.RecordBatch:
    pieces = [piece for sequence in sequences for piece in sequence]
    piece_counts = np.array([len(sequence) for sequence in sequences])
    piece_bounds = sizes_to_offsets(piece_counts)
    lengths, _, loss_tokens = np.array([piece.demand for piece in pieces]).T
    n_tokens = list_sums(lengths, piece_bounds)
    offsets = sizes_to_offsets(lengths)[:-1] - np.repeat(
        sizes_to_offsets(n_tokens)[:-1], piece_counts
    )
    bounds = sizes_to_offsets(
        np.where(np.bitwise_count(n_tokens) == 1, n_tokens, limits.tokens)
    )
    ids = np.full(bounds[-1], pad_id, "<u4")
    mask = np.zeros(bounds[-1], np.uint8)
    for piece, start in zip(
        pieces, (np.repeat(bounds[:-1], piece_counts) + offsets).tolist()
    ):
        ids[start : start + len(piece.ids)] = piece.ids
        mask[start : start + len(piece.ids)] = piece.loss_mask
    piece_metadata = as_structs(
        example_id=pa.array([piece.example_id for piece in pieces], pa.int64()),
        start=np.array([piece.start for piece in pieces]),
        length=lengths,
        example_tokens=np.array([piece.example_tokens for piece in pieces]),
        offset=offsets,
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(sequences)),
            "n_tokens": n_tokens,
            "loss_tokens": list_sums(loss_tokens, piece_bounds),
            "input_ids": as_binary(ids, bounds),
            "loss_mask": as_binary(mask, bounds),
            "pieces": as_lists(piece_metadata, piece_bounds),
        }
    )
