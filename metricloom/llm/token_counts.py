"""Maintain exact token counts incrementally, without re-encoding whole documents after edits.

Text is split into leaves where a word ends and whitespace begins. No pre-token crosses such a boundary, so the
leaf token counts sum to the document's token count. Each document has two segment trees, one for character counts
and one for token counts. An edit locates the affected leaves in the character tree. Only those leaves are
re-encoded, and the deltas propagate to the root of the token tree.
"""

import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, pairwise
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from metricloom.llm.arrays import SLICE_BYTES, split_text_batches
from metricloom.llm.encoder import PROBE_TEXT, Encoder, BroadcastEncoder
from metricloom.llm.tables import select_id_and_text

LEAF_CHARS = 128
WORD_END = r"(?<=\S)(?=[ \t\n\r])"
LEAF = re.compile(rf".{{{LEAF_CHARS},}}?{WORD_END}|.+", re.DOTALL)
TREE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "added_tokens": pa.int64(),
        "encoded_chars": pa.int64(),
        "char_sums": pa.binary(),
        "token_sums": pa.binary(),
    }
)
TREE_COLUMNS = """
    doc_id BIGINT, text STRING, n_tokens BIGINT, added_tokens BIGINT,
    encoded_chars BIGINT, char_sums BINARY, token_sums BINARY"""


class SumTree:
    """Array-backed segment tree: node 1 is the root, and node `i` is the sum of nodes `2i` and `2i + 1`."""

    def __init__(self, nodes: bytes | list[int]):
        self.nodes = array("I", nodes)
        self.width = len(self.nodes) // 2

    @classmethod
    def over(cls, leaves: list[int]) -> "SumTree":
        nodes = level = leaves + [0] * (
            (1 << (len(leaves) - 1).bit_length()) - len(leaves)
        )
        while len(level) > 1:
            level = list(map(add, level[::2], level[1::2]))
            nodes = level + nodes
        return cls([0, *nodes])

    @property
    def total(self) -> int:
        return self.nodes[1]

    @property
    def leaves(self) -> list[int]:
        return self.nodes[self.width :].tolist()

    def set(self, leaf: int, value: int) -> None:
        node = self.width + leaf
        delta = value - self.nodes[node]
        while node:
            self.nodes[node] += delta
            node //= 2

    def find(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing `position`, clamping out-of-range positions."""
        position = min(max(position, 0), self.total - 1)
        node = 1
        offset = 0
        while node < self.width:
            node *= 2
            if offset + self.nodes[node] <= position:
                offset += self.nodes[node]
                node += 1
        return node - self.width, offset


class CountedText:
    """A document's text leaves and segment trees. Token counts for `stale` leaves are invalid until `recount`."""

    def __init__(
        self,
        doc_id: int | None,
        text: str,
        char_sums: bytes | None = None,
        token_sums: bytes | None = None,
    ):
        self.doc_id = doc_id
        if char_sums is None:
            leaves = LEAF.findall(text) or [""]
            self._lay_out(leaves, [None] * len(leaves))
        else:
            self.chars = SumTree(char_sums)
            self.tokens = SumTree(token_sums)
            self.stale = set()
            self.leaves = [
                text[start:stop]
                for start, stop in pairwise(accumulate(self.chars.leaves, initial=0))
            ]
        self.counted = self.tokens.total

    def edit(self, position: int, delete: int, insert: str) -> None:
        start = min(max(position, 0), self.chars.total)
        stop = min(start + max(delete, 0), self.chars.total)
        # Include one unchanged character on each side so both region boundaries stay aligned with word ends.
        (first, offset), (last, _) = self.chars.find(start - 1), self.chars.find(stop)
        affected = slice(first, last + 1)
        region = "".join(self.leaves[affected])
        region = region[: start - offset] + insert + region[stop - offset :]
        if len(region) <= 4 * LEAF_CHARS or len(chunks := LEAF.findall(region)) == 1:
            for leaf, chunk in enumerate([region] + [""] * (last - first), first):
                self.leaves[leaf] = chunk
                self.chars.set(leaf, len(chunk))
                self.stale.add(leaf)
        else:
            counts = [
                None if leaf in self.stale else count
                for leaf, count in enumerate(self.tokens.leaves)
            ]
            self.leaves[affected], counts[affected] = chunks, [None] * len(chunks)
            self._lay_out(
                *map(list, zip(*(pair for pair in zip(self.leaves, counts) if pair[0])))
            )

    def recount(self, counts: dict[int, int]) -> None:
        """Update the token counts of stale leaves. When many have changed, rebuilding the tree is cheaper."""
        if 4 * len(counts) > self.tokens.width:
            self.tokens = SumTree.over(
                [
                    counts.get(leaf, count)
                    for leaf, count in enumerate(self.tokens.leaves)
                ]
            )
        else:
            for leaf, count in counts.items():
                self.tokens.set(leaf, count)
        self.stale, self.counted = set(), self.tokens.total

    def _lay_out(self, leaves: list[str], counts: list[int | None]) -> None:
        self.leaves, self.stale = leaves, {
            leaf for leaf, count in enumerate(counts) if count is None
        }
        self.chars = SumTree.over(list(map(len, leaves)))
        self.tokens = SumTree.over([count or 0 for count in counts])


def build_trees(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return each row's `doc_id`, `text`, `n_tokens`, `encoded_chars` and trees, to store and pass to `apply_edits`.

    Null text becomes an empty string with no tokens. Rows with null or duplicate ids are processed normally.
    The tokenizer must end a pre-token at the end of every word, as byte-level and word-level BPE do.
    """
    encoder = BroadcastEncoder(docs.sparkSession, tokenizer)
    probe_parts = pa.array(re.split(WORD_END, PROBE_TEXT))
    if not np.array_equal(
        encoder.get().encode(probe_parts)[0],
        encoder.get().encode(pa.array([PROBE_TEXT]))[0],
    ):
        raise ValueError(
            f"the tokens of {tokenizer} span words, so a text cannot be counted in parts"
        )

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _recount_in_batches(
            (
                CountedText(row["doc_id"], row["text"] or "")
                for row in _iter_rows(batches)
            ),
            encoder.get(),
        )

    return select_id_and_text(docs).mapInArrow(build_partition, TREE_COLUMNS)


def apply_edits(trees: DataFrame, edits: DataFrame, tokenizer: str) -> DataFrame:
    """Apply `edits` and return the updated trees with `added_tokens` and `encoded_chars`, ready for further edits.

    An edit (`doc_id`, `edit_id`, `position`, `delete`, `insert`) replaces `delete` characters at the zero-based
    `position` with `insert`. A document's edits are applied sequentially in `edit_id` order, and are streamed rather
    than collected in memory. Positions and lengths are clamped to the text. A null position appends, and a null
    `delete` or `insert` deletes or inserts nothing. Edits with an unknown or null `doc_id` are ignored.
    Edits are deduplicated on (`doc_id`, `edit_id`) and trees on `doc_id`, keeping the first in sort order. Trees
    with a null id pass through unchanged.
    """
    encoder = BroadcastEncoder(trees.sparkSession, tokenizer)

    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _recount_in_batches(
            _iter_edited_documents(_iter_rows(batches)), encoder.get()
        )

    edit_rows = edits.filter("doc_id IS NOT NULL").select(
        "doc_id",
        lit(True).alias("is_edit"),
        "edit_id",
        "position",
        "delete",
        col("insert").alias("text"),
    )
    tree_rows = trees.select(
        "doc_id", lit(False).alias("is_edit"), "text", "char_sums", "token_sums"
    )
    combined_df = tree_rows.unionByName(
        edit_rows, allowMissingColumns=True
    ).repartition(coalesce("doc_id", xxhash64("text")))
    sorted_df = combined_df.sortWithinPartitions(
        "doc_id", "is_edit", "edit_id", "position", "delete", "text"
    )
    return sorted_df.mapInArrow(update_partition, TREE_COLUMNS)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in split_text_batches(batches) for row in batch.to_pylist())


def _iter_edited_documents(rows: Iterator[dict]) -> Iterator[CountedText]:
    get_tree_fields = itemgetter("doc_id", "text", "char_sums", "token_sums")
    for doc_id, group in groupby(rows, itemgetter("doc_id")):
        if doc_id is None:
            yield from (CountedText(*get_tree_fields(row)) for row in group)
        elif not (first_row := next(group))["is_edit"]:
            document = CountedText(*get_tree_fields(first_row))
            for _, edit_group in groupby(
                filter(itemgetter("is_edit"), group), itemgetter("edit_id")
            ):
                edit = next(edit_group)
                position = (
                    document.chars.total
                    if edit["position"] is None
                    else edit["position"]
                )
                document.edit(position, edit["delete"] or 0, edit["text"] or "")
            yield document


def _recount_in_batches(
    documents: Iterator[CountedText], encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for document in documents:
        buffer.append(document)
        buffer_size += document.chars.total + LEAF_CHARS
        if buffer_size >= SLICE_BYTES:
            yield _recount_batch(buffer, encoder)
            buffer, buffer_size = [], 0
    if buffer:
        yield _recount_batch(buffer, encoder)


def _recount_batch(documents: list[CountedText], encoder: Encoder) -> pa.RecordBatch:
    """Re-encode the stale leaves of all `documents` in a single encoder call and return the updated rows."""
    stale_texts = pa.array(
        [document.leaves[leaf] for document in documents for leaf in document.stale],
        pa.string(),
    )
    counts = iter(np.diff(encoder.encode(stale_texts)[1]).tolist())
    rows = []
    for document in documents:
        encoded_chars = sum(len(document.leaves[leaf]) for leaf in document.stale)
        previous_total = document.counted
        document.recount({leaf: next(counts) for leaf in document.stale})
        total = document.counted
        tree_bytes = (document.chars.nodes.tobytes(), document.tokens.nodes.tobytes())
        rows.append(
            (
                document.doc_id,
                "".join(document.leaves),
                total,
                total - previous_total,
                encoded_chars,
                *tree_bytes,
            )
        )
    return pa.record_batch(list(map(list, zip(*rows))), TREE_SCHEMA)
