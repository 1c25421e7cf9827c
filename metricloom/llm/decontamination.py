"""Detect benchmark items in training documents, including reformatted or lightly edited copies.

Every document shingle is looked up in an inverted index of the items' shingles. A span can only reach similarity `s`
if its document contains that fraction of the item's weight, so selecting those documents as candidates loses no
matches. Their spans are then scored against the item by the exact weighted Jaccard similarity of their shingles.
A span starts and ends at a shared shingle, so the text around a quoted item does not lower its score.

The benchmark is the query set: it is broadcast in blocks of bounded size, each block takes one scan, and documents
are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    lit,
    min_by,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
)

from metricloom.llm.arrays import (
    as_lists,
    sizes_to_offsets,
    parent_indices,
    chunk_slices,
    concat_ranges,
    split_text_batches,
)
from metricloom.llm.stretches import ShingleSpanIndex
from metricloom.llm.tables import row_key, checkpoint_to_storage, valid_text
from metricloom.llm.words import shingle_hashes, split_terms
from metricloom.operators.skew import lookup

MATCH_SCHEMA = """
    key STRUCT<doc_id: BIGINT, text_hash: BIGINT>,
    item_id BIGINT, similarity DOUBLE, first_term BIGINT, n_terms BIGINT"""
INDEX_ENTRIES_PER_TERM = 16
HITS_PER_BATCH = 1 << 20
# Number of hash bits in the prefilter, a boolean table that rejects most shingles before the index lookup.
PREFILTER_BITS = 23
# Similarities are rounded to nine decimal places, so thresholds need this tolerance.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MatchOptions:
    """Options for matching benchmark items. Terms are lower-cased runs of letters and digits.

    Items with fewer than `min_terms` terms are skipped because they match by chance. `block_entries` limits the index
    size for one block of items, at about 12 bytes per entry.
    """

    shingle_terms: int = 3
    min_similarity: float = 0.5
    min_terms: int = 5
    block_entries: int = 8_000_000


class ItemBlockIndex:
    """Inverted index for a block of items with the same shingle width. Built on the executors."""

    def __init__(self, items: list[dict], options: MatchOptions):
        self.matching = options
        self.width = _shingle_width(items[0], options)
        self.floor = max(
            options.min_similarity - ROUNDING_TOLERANCE, ROUNDING_TOLERANCE
        )
        self.item_ids = pa.array([item["item_id"] for item in items], pa.int64())
        self.shingles = []
        self.weights = []
        self.needed = np.zeros(len(items))
        indexed_masks = []
        for item_idx, item in enumerate(items):
            shingles = np.array(item["shingles"])
            weights = np.array(item["weights"])
            if self.width < options.shingle_terms:
                shingles, _ = self._shingled(
                    np.array(item["terms"]).view(np.uint64), np.array([0, self.width])
                )
            # The most common shingles have the longest posting lists. Skip indexing them, up to half of the weight
            # required for a match, and assume that every document contains them. This can only add candidates.
            required_weight = self.floor * weights.sum()
            order = np.argsort(weights)
            is_skipped = (np.cumsum(weights[order]) <= required_weight / 2)[
                np.argsort(order)
            ]
            self.needed[item_idx] = required_weight - weights[is_skipped].sum()
            self.shingles.append(shingles)
            self.weights.append(weights)
            indexed_masks.append(~is_skipped)

        shingles = np.concatenate(self.shingles)
        entries = np.flatnonzero(np.concatenate(indexed_masks))
        entries = entries[np.argsort(shingles[entries])]
        self.entry_item = parent_indices(
            np.array([len(item_shingles) for item_shingles in self.shingles])
        )[entries]
        self.entry_weight = np.concatenate(self.weights)[entries]
        self.known, self.first_entry, self.n_entries = np.unique(
            shingles[entries], return_index=True, return_counts=True
        )
        self.sieve = np.zeros(1 << PREFILTER_BITS, bool)
        self.sieve[self.known & (len(self.sieve) - 1)] = True

    def matches(self, keys: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        terms, match_rows = split_terms(texts), []
        shingles, offsets = self._shingled(terms.hashes(), terms.bounds)
        for text_idx, pairs in groupby(
            self._candidates(shingles, offsets), itemgetter(0)
        ):
            span_index = ShingleSpanIndex(
                shingles[offsets[text_idx] : offsets[text_idx + 1]]
            )
            for _, item_idx in pairs:
                best = span_index.closest(
                    self.shingles[item_idx], self.weights[item_idx], self.floor
                )
                if best and best.similarity >= self.matching.min_similarity:
                    match_rows.append(
                        (
                            text_idx,
                            item_idx,
                            best.similarity,
                            best.first,
                            best.size + self.width - 1,
                        )
                    )
        if match_rows:
            text_idx, item_idx, *span_columns = map(np.array, zip(*match_rows))
            columns = [keys.take(text_idx), self.item_ids.take(item_idx), *span_columns]
            yield pa.record_batch(
                columns, ["key", "item_id", "similarity", "first_term", "n_terms"]
            )

    def _shingled(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        shingles, offsets = shingle_hashes(
            hashes, offsets[:-1], np.diff(offsets), self.width
        )
        return shingles.view(np.int64), offsets

    def _candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield sorted (text index, item index) pairs that share enough shingle weight for a possible match."""
        positions = np.flatnonzero(self.sieve[shingles & (len(self.sieve) - 1)])
        codes = np.searchsorted(self.known, shingles[positions]) % len(self.known)
        hits = (np.searchsorted(offsets, positions, "right") - 1) * len(
            self.known
        ) + codes
        text_indices, codes = np.divmod(
            np.unique(hits[self.known[codes] == shingles[positions]]), len(self.known)
        )
        sizes = self.n_entries[codes]
        for text_slice in chunk_slices(
            np.bincount(text_indices, sizes).astype(np.int64), HITS_PER_BATCH
        ):
            hit_slice = slice(
                *np.searchsorted(text_indices, [text_slice.start, text_slice.stop])
            )
            entries = concat_ranges(
                self.first_entry[codes[hit_slice]], sizes[hit_slice]
            )
            pairs = (
                np.repeat(text_indices[hit_slice], sizes[hit_slice]) * len(self.needed)
                + self.entry_item[entries]
            )
            pairs, pair_idx = np.unique(pairs, return_inverse=True)
            text_idx, item_idx = np.divmod(pairs, len(self.needed))
            is_candidate = (
                np.bincount(pair_idx, self.entry_weight[entries])
                >= self.needed[item_idx]
            )
            yield from zip(
                text_idx[is_candidate].tolist(), item_idx[is_candidate].tolist()
            )


def _shingle_width(item: dict, options: MatchOptions) -> int:
    """Return the shingle width, capped at the item's length so that a short item forms a single shingle."""
    return min(len(item["terms"]), options.shingle_terms)


def prepare_items(benchmark: DataFrame, options: MatchOptions) -> DataFrame:
    """Return each distinct searchable item with its hashed `terms`, distinct `shingles` and their `weights`.

    A shingle shared by `n` items, such as part of a question template, has weight `1 / (1 + ln n)` relative to a
    unique one. Weights are normalised per item so that its rarest shingle has weight 1, as do shingles not in the item.
    """

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            terms = split_terms(batch["text"])
            shingles, offsets = shingle_hashes(
                terms.hashes(), terms.bounds[:-1], terms.counts, options.shingle_terms
            )
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "terms": as_lists(terms.hashes().view(np.int64), terms.bounds),
                    "shingles": as_lists(shingles.view(np.int64), offsets),
                }
            ).filter(pa.array(terms.counts >= max(options.min_terms, 1)))

    texts = benchmark.select(col("item_id").cast("long"), valid_text())
    hashed_items = texts.mapInArrow(
        hash_items, "item_id BIGINT, terms ARRAY<BIGINT>, shingles ARRAY<BIGINT>"
    )
    items = checkpoint_to_storage(
        hashed_items.withColumn("item", xxhash64("item_id", "terms")), "benchmark-items"
    )
    item_shingles = items.select(
        "item", "item_id", explode("shingles").alias("shingle")
    )
    weights = item_shingles.groupBy("shingle").agg(
        expr("1 / (1 + ln(greatest(count(DISTINCT item_id), 1))) AS weight")
    )
    weighted_items = (
        lookup(item_shingles, weights, ["shingle"])
        .groupBy("item")
        .agg(
            sort_array(collect_set(struct("shingle", "weight"))).alias("all"),
            F.max("weight").alias("top"),
        )
    )
    return (
        items.select("item", "item_id", "terms")
        .dropDuplicates(["item"])
        .join(weighted_items, "item")
        .selectExpr(
            "item_id",
            "terms",
            "all.shingle AS shingles",
            "transform(all, one -> one.weight / top) AS weights",
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, options: MatchOptions = MatchOptions()
) -> DataFrame:
    """Return the best match per document `key` and benchmark item, with its `similarity`, `first_term` and `n_terms`.

    `benchmark` has `item_id` and `text` columns. Null and empty texts never match, on either side. Duplicate rows
    count once, IDs may be null or duplicated, and ties are broken by the earliest position.
    """
    spark = docs.sparkSession
    texts = docs.select(row_key(docs).alias("key"), valid_text())

    def scan_for_items(items: list[dict]) -> DataFrame:
        broadcast_state = spark.sparkContext.broadcast({"items": items})

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                if "block" not in (state := broadcast_state.value):
                    state["block"] = ItemBlockIndex(state["items"], options)
                yield from state["block"].matches(batch["key"], batch["text"])

        return texts.mapInArrow(match_batches, MATCH_SCHEMA)

    block_matches = [
        scan_for_items(items)
        for items in _iter_item_blocks(prepare_items(benchmark, options), options)
    ]
    matches = reduce(
        DataFrame.unionByName,
        block_matches or [spark.createDataFrame([], MATCH_SCHEMA)],
    )
    best_span = F.min(
        struct(
            (-col("similarity")).alias("rank"), "first_term", "n_terms", "similarity"
        )
    )
    best_matches = matches.groupBy("key", "item_id").agg(best_span.alias("best"))
    return checkpoint_to_storage(
        best_matches.select(
            "key", "item_id", "best.similarity", "best.first_term", "best.n_terms"
        ),
        "leaks",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, options: MatchOptions = MatchOptions()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, match count `n_items` and best-matching `item_id`.

    `similarity` is the score of the best match, or 0 for a clean document. Ties are broken by the smallest `item_id`.
    """
    best_item_id = min_by("item_id", struct(-col("similarity"), "item_id")).alias(
        "item_id"
    )
    matches_by_doc = find_contamination(docs, benchmark, options).groupBy("key")
    summary = matches_by_doc.agg(
        count("*").alias("n_items"),
        best_item_id,
        F.max("similarity").alias("similarity"),
    )
    rows = lookup(
        docs.select(row_key(docs).alias("key")), summary, ["key"], "left"
    ).fillna(0, ["n_items", "similarity"])
    return rows.selectExpr(
        "key.doc_id", "n_items > 0 AS contaminated", "n_items", "item_id", "similarity"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, options: MatchOptions = MatchOptions()
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a benchmark item, leaving the others unchanged."""
    rows = docs.select(row_key(docs).alias("key"), struct("*").alias("row"))
    return lookup(
        rows,
        find_contamination(docs, benchmark, options).select("key"),
        ["key"],
        "left_anti",
    ).select("row.*")


def with_long_lines(benchmark: DataFrame, min_words: int = 8) -> DataFrame:
    """Extend the benchmark with the item fragments that can remain after line removal, under the same IDs.

    The fragments are each long line, and the first and last lines concatenated. The start and end of a quoted item can
    share a line with the surrounding text, so they remain when the lines between them are removed as boilerplate.
    """
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))
    item_lines = benchmark.select("item_id", lines.alias("lines"))
    exploded_lines = item_lines.select("item_id", explode("lines").alias("text"))
    long_lines = exploded_lines.filter(regexp_count("text", lit(r"\S+")) >= min_words)
    first_and_last = concat_ws("\n", element_at("lines", 1), element_at("lines", -1))
    boundary_lines = item_lines.filter(size("lines") > 2).select(
        "item_id", first_and_last
    )
    return benchmark.select("item_id", "text").union(long_lines).union(boundary_lines)


def _iter_item_blocks(items: DataFrame, options: MatchOptions) -> Iterator[list[dict]]:
    """Yield the items in blocks of bounded size, each with a single shingle width."""
    block, n_entries = [], 0
    for item in map(
        Row.asDict, items.orderBy(size("terms"), "item_id").toLocalIterator()
    ):
        item_entries = INDEX_ENTRIES_PER_TERM * len(item["terms"])
        is_full = n_entries + item_entries > options.block_entries
        if block and (
            is_full
            or _shingle_width(item, options) != _shingle_width(block[0], options)
        ):
            yield block
            block, n_entries = [], 0
        block.append(item)
        n_entries += item_entries
    if block:
        yield block
