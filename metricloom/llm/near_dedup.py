"""Near-duplicate detection with MinHash.

1. Compute a MinHash signature for every document in one pass. Documents with identical shingle sets are
   deduplicated to a single representative for the remaining steps.
2. Split the signatures into LSH bands. Documents that share a band, and whose full signatures are similar enough,
   are candidates. Their connected components are the candidate clusters.
3. Fetch only the texts in those clusters and verify links on the full shingle sets. The connected components of
   the verified links are the near-duplicate groups.

`linking.spanning_links` handles buckets and clusters of any size exactly, without materialising all pairs.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    struct,
    substring,
    xxhash64,
)

from metricloom.llm.arrays import (
    GOLDEN,
    as_binary,
    sizes_to_offsets,
    factorize,
    list_sums,
    mix64,
    chunk_slices,
    split_text_batches,
)
from metricloom.llm.linking import linked_components
from metricloom.llm.tables import select_id_and_text, checkpoint_to_storage
from metricloom.llm.words import shingle_hashes, split_words
from metricloom.operators.skew import deduplicate_by_key, first_per_key, lookup

SHINGLE_SET_KEY = ["n_shingles", "set_sum", "set_mixed_sum"]
# Probability that the signature check rejects two documents whose similarity is exactly at the threshold.
SIGNATURE_MISS_PROBABILITY = 1e-7
# Number of shingles hashed per chunk, small enough to fit in the CPU cache.
SHINGLE_CACHE_SIZE = 16_384
# Base weight added to each document's shingle count, which limits the number of documents per block.
MEMBER_WEIGHT = 2000


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH configuration.

    Two documents are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `threshold`. There are no false positives. A pair with similarity `s` shares no band with probability
    `(1 - s ** rows) ** bands`, which is about one in eight million at the default threshold. `block_size` is the
    number of documents compared per block.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows: int = 5
    block_size: int = 256

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows, self.block_size) < 1
        ):
            raise ValueError(
                "threshold must be above 0 and at most 1, and all sizes at least 1"
            )

    @property
    def size(self) -> int:
        return self.bands * self.rows

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature values required of a candidate pair.

        A true match fails this check with probability at most `SIGNATURE_MISS_PROBABILITY`.
        """
        n, p = self.size, Fraction(str(self.threshold))
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, probability in enumerate(cdf)
            if probability > SIGNATURE_MISS_PROBABILITY
        )


def near_duplicates(docs: DataFrame, config: MinHash = MinHash()) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `kept`.

    Words are split on ASCII whitespace, with A to Z lower-cased. A text shorter than the shingle size yields one
    shingle. A null or blank text has no shingles and is never linked. Rows are deduplicated by `doc_id`, keeping
    the text with the smallest hash. Rows with a null id cannot be linked and are dropped.
    """
    texts = select_id_and_text(docs, xxhash64("text").alias("text_hash")).filter(
        "doc_id IS NOT NULL"
    )
    sketches = checkpoint_to_storage(
        first_per_key(_compute_sketches(texts, config), ["doc_id"], "text_hash"),
        "minhash",
    )
    n_docs = sketches.count()
    deduped = checkpoint_to_storage(
        first_per_key(sketches.filter("n_shingles > 0"), SHINGLE_SET_KEY, "doc_id"),
        "minhash-distinct",
        n_docs,
    )
    buckets = checkpoint_to_storage(
        _candidate_buckets(deduped, config), "minhash-buckets", n_docs * config.bands
    )
    roots = _verify_candidates(_candidates(buckets, config), deduped, texts, config)

    with_roots = deduped.select(*SHINGLE_SET_KEY, col("doc_id").alias("node")).join(
        roots, "node", "left"
    )
    roots_by_set = with_roots.select(
        *SHINGLE_SET_KEY, coalesce("root", "node").alias("root")
    )
    component_id = coalesce("root", "doc_id")
    return lookup(
        sketches.select("doc_id", *SHINGLE_SET_KEY),
        roots_by_set,
        SHINGLE_SET_KEY,
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, config: MinHash = MinHash()) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each group of `near_duplicates`."""
    retained_ids = near_duplicates(docs, config).filter("kept").select("doc_id")
    rows = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        struct("*").alias("row"),
    )
    return (
        first_per_key(rows, ["doc_id"], "text_hash")
        .join(retained_ids, "doc_id", "left_semi")
        .select("row.*")
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text as 64-bit hashes, and the per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    shingles, offsets = shingle_hashes(
        words.hashes(), words.bounds[:-1], words.counts, shingle_words
    )
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], sizes_to_offsets(is_first)[offsets]


def minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return one byte of each set's minimum under each of `n_hashes` universal (multiply-add-shift) hash functions."""
    multipliers, addends = mix64(
        GOLDEN * np.arange(1, 2 * n_hashes + 1, dtype=np.uint64)
    ).reshape(2, n_hashes)
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    stops = offsets[non_empty + 1]
    min_hashes = np.empty((n_hashes, len(non_empty)), np.uint64)
    for chunk in chunk_slices(stops - starts, SHINGLE_CACHE_SIZE):
        keys = shingles[starts[chunk.start] : stops[chunk.stop - 1]] >> 32
        hashes = np.empty_like(keys)
        chunk_offsets = starts[chunk] - starts[chunk.start]
        for multiplier, addend, row in zip(multipliers, addends, min_hashes[:, chunk]):
            np.add(np.multiply(keys, multiplier, out=hashes), addend, out=hashes)
            np.minimum.reduceat(hashes, chunk_offsets, out=row)
    signatures = np.zeros((len(offsets) - 1, n_hashes), np.uint8)
    signatures[non_empty] = (mix64(min_hashes >> 32) >> 56).T
    return signatures


def _compute_sketches(texts: DataFrame, config: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], config.shingle_words)
            signatures = minhash_signatures(shingles, offsets, config.size)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": np.diff(offsets),
                    "set_sum": list_sums(shingles, offsets).view(np.int64),
                    "set_mixed_sum": list_sums(mix64(shingles), offsets).view(np.int64),
                    "signature": as_binary(
                        signatures.ravel(), np.arange(len(offsets)) * config.size
                    ),
                }
            )

    bigint_fields = ", ".join(
        f"{name} BIGINT" for name in ["doc_id", "text_hash", *SHINGLE_SET_KEY]
    )
    return texts.mapInArrow(sketch_batches, f"{bigint_fields}, signature BINARY")


def _candidate_buckets(sketches: DataFrame, config: MinHash) -> DataFrame:
    """Return the members of LSH buckets with two or more documents. `centrality` sums a document's bucket sizes."""
    starts = range(1, config.size + 1, config.rows)
    bands = array(
        *(
            xxhash64(lit(start), substring("signature", start, config.rows))
            for start in starts
        )
    )
    buckets = sketches.select(
        explode(bands).alias("group"), col("doc_id").alias("node")
    )
    shared_buckets = buckets.groupBy("group").count().filter("count > 1")
    return (
        lookup(buckets, shared_buckets.hint("shuffle_hash"), ["group"])
        .join(
            sketches.selectExpr(
                "doc_id AS node", "signature AS payload", "1 AS weight"
            ),
            "node",
        )
        .withColumn("centrality", F.sum("count").over(Window.partitionBy("node")))
    )


def _candidates(buckets: DataFrame, config: MinHash) -> DataFrame:
    """Return each `node` whose signature is similar to another's, with its `centrality` and verification `groups`.

    A node is normally verified within its cluster. Large, sparsely connected clusters (chains) are verified per
    bucket instead, because their buckets contain fewer pairs.
    """
    min_matches = config.least_agreement

    def make_signature_matcher(
        payloads: Sequence[bytes],
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        signatures = np.frombuffer(b"".join(payloads), np.uint8).reshape(
            len(payloads), -1
        )
        return (
            lambda member, others: (signatures[others] == signatures[member]).sum(
                axis=1
            )
            >= min_matches
        )

    roots = linked_components(buckets, make_signature_matcher, config.block_size)
    clustered = checkpoint_to_storage(
        roots.selectExpr("explode(array(node, root)) AS node", "root")
        .unionByName(
            buckets.select("node", "group", "centrality"), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in ("root", "centrality")),
            collect_list("group").alias("buckets"),
        )
        .filter("root IS NOT NULL"),
        "minhash-clusters",
        buckets.count(),
    )
    is_chain = (
        f"count(*) > {config.block_size} AND avg(centrality) < count(*) AS is_chain"
    )
    chains = clustered.groupBy("root").agg(expr(is_chain)).filter("is_chain")
    groups_expr = "if(is_chain, transform(buckets, bucket -> xxhash64(root, bucket)), array(root)) AS groups"
    return lookup(clustered, chains, ["root"], "left").selectExpr(
        "node", "centrality", groups_expr
    )


def _verify_candidates(
    candidates: DataFrame, sketches: DataFrame, texts: DataFrame, config: MinHash
) -> DataFrame:
    """Check exact Jaccard similarity and return `node` and `root` for each document connected to a smaller id."""
    numerator, denominator = Fraction(str(config.threshold)).as_integer_ratio()

    def make_jaccard_matcher(
        payloads: Sequence[str],
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        shingles, offsets = shingle_sets(
            pa.array(payloads, pa.string()), config.shingle_words
        )
        codes = factorize(shingles)
        sizes = np.diff(offsets)

        def meets_threshold(member: int, others: np.ndarray) -> np.ndarray:
            mask = np.zeros(len(codes), np.uint8)
            mask[codes[offsets[member] : offsets[member + 1]]] = 1
            span = offsets[others[0] : others[-1] + 2]
            intersection = np.add.reduceat(
                mask.take(codes[span[0] : span[-1]]),
                span[:-1] - span[0],
                dtype=np.int64,
            )
            intersection = intersection[others - others[0]]
            return denominator * intersection >= numerator * (
                sizes[member] + sizes[others] - intersection
            )

        return meets_threshold

    members = sketches.selectExpr("doc_id AS node", "text_hash", "n_shingles").join(
        candidates, "node"
    )
    with_text = lookup(
        texts.withColumnRenamed("doc_id", "node"),
        members.hint("shuffle_hash"),
        ["node", "text_hash"],
    )
    weight = col("n_shingles") + MEMBER_WEIGHT
    deduped = checkpoint_to_storage(
        deduplicate_by_key(with_text, ["node"]).withColumnRenamed("text", "payload"),
        "minhash-texts",
    )
    exploded = deduped.select(
        explode("groups").alias("group"),
        "node",
        weight.alias("weight"),
        "centrality",
        "payload",
    )
    return linked_components(
        exploded, make_jaccard_matcher, config.block_size * MEMBER_WEIGHT
    )
