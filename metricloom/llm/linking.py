"""Connected components of matching members within groups, computed without materialising all pairs.

A group that fits in one block is processed as a whole. A larger group is hash-partitioned into blocks, and its
members are first compared with a common pivot, which resolves a group of near duplicates in linear time. Only members
not connected to the pivot are then compared with all the others, two blocks at a time. Each task holds at most two
blocks and emits no more links than it has input members, and connectivity is fully preserved.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from metricloom.llm.components import connected_components
from metricloom.llm.tables import checkpoint_to_storage
from metricloom.operators.skew import lookup

# Takes member payloads and returns a matcher that compares one member with others, all referenced by index.
MatcherFactory = Callable[[list], Callable[[int, np.ndarray], np.ndarray]]
MEMBER_KEY = ["group", "node"]
LINKS_PER_BATCH = 50_000


def linked_components(
    members: DataFrame, make_matcher: MatcherFactory, block_weight: int
) -> DataFrame:
    """Return the `connected_components` of the `spanning_links` of `members`."""
    return connected_components(
        spanning_links(members, make_matcher, block_weight), members.count()
    )


def spanning_links(
    members: DataFrame, make_matcher: MatcherFactory, block_weight: int
) -> DataFrame:
    """Return links (`node`, `other`) with the same connectivity as the full set of matches within each group.

    `members` is a materialised table of `group`, `node`, `weight`, `centrality` and the `payload` to match on.
    A block is a set of members with a total weight of about `block_weight`. A group's pivot is its member with the
    highest centrality.
    """
    n_members = members.count()
    pivot = max_by("node", struct("centrality", "node")).alias("pivot")
    group_stats = members.groupBy("group").agg(
        ceil(F.sum("weight") / block_weight).alias("blocks"), pivot
    )
    large_groups = checkpoint_to_storage(
        group_stats.filter("blocks > 1"), "large-groups", n_members
    )
    if large_groups.count() == 0:
        return _link_tiles(
            members.selectExpr("*", "0L AS tile", "false AS leads"), make_matcher
        ).drop("group")

    joined = lookup(members, large_groups, ["group"], "left").withColumn(
        "leads", expr("node <=> pivot")
    )
    block_ids = when(col("leads"), expr("sequence(0L, blocks - 1)")).otherwise(
        array(_block_id("blocks"))
    )
    first_pass = checkpoint_to_storage(
        _link_tiles(joined.withColumn("tile", explode(block_ids)), make_matcher),
        "links",
    )

    # The pivot sorts first in every block, so all members connected to it in that block link directly to it.
    resolved = lookup(
        first_pass.withColumnRenamed("other", "pivot"),
        large_groups,
        ["group", "pivot"],
        "left_semi",
    )
    non_pivots = joined.filter("node != pivot").join(
        resolved.selectExpr("group", "node", "false AS loose"), MEMBER_KEY, "left"
    )
    flagged = checkpoint_to_storage(
        non_pivots.fillna({"loose": True}).select(
            *MEMBER_KEY, "weight", "payload", "loose"
        ),
        "unsettled",
        n_members,
    )
    return first_pass.unionByName(
        _link_tiles(_pair_blocks(flagged, block_weight), make_matcher)
    ).drop("group")


def spanning_forest(
    n_members: int, matcher: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Yield (member, root) for each non-root index, where the root is the smallest index in its component.

    Uses breadth-first search and skips comparisons between members that are already connected.
    """
    unvisited = np.arange(n_members)
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        component = [root]
        for member in component:
            if len(unvisited) and (is_match := matcher(member, unvisited)).any():
                component += unvisited[is_match].tolist()
                unvisited = unvisited[~is_match]
        yield from ((member, root) for member in component[1:])


def _block_id(n_blocks_col: str) -> Column:
    return coalesce(pmod(xxhash64("node"), n_blocks_col), lit(0))


def _pair_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles that pair each block of unresolved (`loose`) members with every block in its group.

    Unresolved blocks get the lowest block ids.
    """
    weights = (
        F.sum(when(col("loose") == flag, col("weight")).otherwise(0))
        for flag in (True, False)
    )
    block_counts = members.groupBy("group").agg(
        *(ceil(weight / block_weight) for weight in weights)
    )
    joined = lookup(
        members,
        block_counts.toDF("group", "n_loose", "n_settled").filter("n_loose > 0"),
        ["group"],
    )
    block_id = when(col("loose"), _block_id("n_loose")).otherwise(
        col("n_loose") + _block_id("n_settled")
    )
    partner_ids = expr(
        "explode(sequence(0L, if(loose, n_loose + n_settled, n_loose) - 1))"
    )
    paired = joined.select(
        *MEMBER_KEY,
        "payload",
        "n_loose",
        block_id.alias("block"),
        partner_ids.alias("partner"),
    )
    return paired.selectExpr(
        "*",
        "greatest(block, partner) * n_loose + least(block, partner) AS tile",
        "false AS leads",
    )


def _link_tiles(tiles: DataFrame, make_matcher: MatcherFactory) -> DataFrame:
    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            [column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns]
            for batch in batches
        )
        links = []
        for (group, _), tile in groupby(
            (row for batch in columns for row in zip(*batch)), itemgetter(0, 1)
        ):
            _, _, nodes, payloads = zip(*tile)
            if len(nodes) > 1:
                forest = spanning_forest(len(nodes), make_matcher(payloads))
                links += [
                    (group, nodes[member], nodes[root]) for member, root in forest
                ]
            if len(links) >= LINKS_PER_BATCH:
                yield _to_record_batch(links)
                links = []
        yield _to_record_batch(links)

    sorted_tiles = tiles.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", desc("leads"), "node"
    )
    rows = sorted_tiles.select("group", "tile", "node", "payload")
    return rows.mapInArrow(find_links, "group BIGINT, node BIGINT, other BIGINT")


def _to_record_batch(links: list[tuple[int, int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(links, np.int64).reshape(-1, 3).T), ["group", "node", "other"]
    )
