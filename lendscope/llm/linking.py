"""Connected components over matching members of each group, without materializing all pairs.

Each task processes tiles of bounded weight, compares only members it has not yet connected, and emits at most one
edge per member. An oversized group is first partitioned into overlapping blocks, which connects a large cluster of
near-duplicates in linear time. Members left outside the group's largest component are then compared with the
whole group, tile by tile, so no connection is missed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from lendscope.llm.arrays import offsets_to_segment_ids, run_starts, segment_sums
from lendscope.operators.components import connected_components
from lendscope.operators.joins import join_lookup
from lendscope.sources.scratch import materialize

# Takes a batch of tiles and returns a vectorized predicate that tests pairs of row indices for a match.
PairPredicateFactory = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


def connect_within_groups(
    memberships_df: DataFrame,
    details_df: DataFrame,
    make_predicate: PairPredicateFactory,
    tile_weight: int,
) -> DataFrame:
    """Return ``node`` and ``component`` for each node that matches another node in the same group.

    ``memberships_df`` has integer columns ``group``, ``node`` and ``weight``; a node may be in a few groups.
    ``details_df`` has one row per ``node`` with the columns the predicate reads. Both are scanned more than once.
    """
    group_sizes_df = memberships_df.groupBy("group").agg(
        count("*").alias("members"), F.sum("weight").alias("weight")
    )
    groups_df = group_sizes_df.filter("members > 1").selectExpr(
        "group", f"least(members, ceil(weight / {tile_weight})) AS blocks"
    )
    members_df = join_lookup(
        memberships_df,
        materialize(groups_df, "link-groups"),
        ["group"],
        spread_by=["node"],
    )
    members_df = materialize(members_df, "link-members")

    details_df = details_df.select(
        "node", struct(*details_df.drop("node").columns).alias("details")
    )
    components_df = connected_components(
        _link_tiles(_build_overlapping_tiles(members_df, details_df), make_predicate)
    )

    oversized_df = members_df.filter("blocks > 1")
    if oversized_df.isEmpty():
        return components_df
    labeled_df = oversized_df.join(components_df, "node", "left").withColumn(
        "label", coalesce("component", "node")
    )
    residual_edges_df = _link_tiles(
        _build_residual_tiles(
            materialize(labeled_df, "link-labels"), details_df, tile_weight
        ),
        make_predicate,
    )
    if residual_edges_df.isEmpty():
        return components_df
    return connected_components(
        components_df.toDF("src", "dst").union(residual_edges_df)
    )


def _assign_block(salt: int, block_count_column: str) -> Column:
    return pmod(xxhash64("group", "node", lit(salt)), block_count_column)


def _build_overlapping_tiles(members_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Build one all-pairs tile per block. Each member of an oversized group is assigned to up to two blocks."""
    block_ids = array_distinct(
        array(_assign_block(0, "blocks"), _assign_block(1, "blocks"))
    )
    blocked_df = members_df.join(details_df, "node").withColumn(
        "block", explode(block_ids)
    )
    role_exprs = ("true AS seeks", "true AS offers")
    return blocked_df.selectExpr(
        "xxhash64(group, block) AS tile",
        "node",
        "node AS label",
        *role_exprs,
        "details.*",
    )


def _build_residual_tiles(
    members_df: DataFrame, details_df: DataFrame, tile_weight: int
) -> DataFrame:
    """Build tiles that pair each member outside its group's largest component (by weight) with the whole group."""
    residual_groups_df = (
        members_df.groupBy("group", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            max_by("label", "weight").alias("main"),
            expr(f"ceil((sum(weight) - max(weight)) / {tile_weight})").alias(
                "stray_blocks"
            ),
        )
        .filter("stray_blocks > 0")
    )
    joined_df = join_lookup(
        members_df,
        materialize(residual_groups_df, "link-strays"),
        ["group"],
        spread_by=["node"],
    )
    joined_df = joined_df.join(details_df, "node")
    probes_df = joined_df.filter("label != main").withColumns(
        {"i": _assign_block(2, "stray_blocks"), "seeks": lit(True)}
    )
    candidates_df = joined_df.withColumns(
        {"j": _assign_block(0, "blocks"), "seeks": lit(False)}
    )
    return (
        probes_df.withColumn("j", expr("explode(sequence(0, blocks - 1))"))
        .unionByName(
            candidates_df.withColumn(
                "i", expr("explode(sequence(0, stray_blocks - 1))")
            )
        )
        .selectExpr(
            "xxhash64(group, i, j) AS tile",
            "node",
            "label",
            "seeks",
            "NOT seeks AS offers",
            "details.*",
        )
    )


def _link_tiles(tiles_df: DataFrame, make_predicate: PairPredicateFactory) -> DataFrame:
    """Return label edges (``src``, ``dst``), comparing probes (``seeks``) to later candidates (``offers``) per tile."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(batch, make_predicate)
            for batch in _align_batches_to_tiles(batches)
        )

    sorted_df = tiles_df.repartition("tile").sortWithinPartitions(
        "tile", "offers", "node"
    )
    return materialize(
        sorted_df.mapInArrow(link_partition, "src long, dst long"), "links"
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    buffer = []
    for batch in batches:
        last_tile_start = run_starts(batch["tile"].to_numpy())[-1]
        if last_tile_start:
            yield pa.concat_batches([*buffer, batch[:last_tile_start]])
            buffer = []
        buffer.append(batch[last_tile_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _find_spanning_edges(
    batch: pa.RecordBatch, make_predicate: PairPredicateFactory
) -> pa.RecordBatch:
    """Scan all probes' candidates in lockstep, merge matching labels with union-find and return label-to-root edges."""
    is_probe, is_candidate = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("seeks", "offers")
    )
    tile_offsets = np.append(run_starts(batch["tile"].to_numpy()), len(batch))
    labels, label_idx = np.unique(batch["label"].to_numpy(), return_inverse=True)
    roots = np.arange(len(labels))
    is_match = make_predicate(batch)

    probe_idx = np.flatnonzero(is_probe)
    tile_idx = offsets_to_segment_ids(tile_offsets)[probe_idx]
    tile_ends = tile_offsets[1:][tile_idx]
    candidate_idx = np.maximum(
        probe_idx + 1, tile_ends - segment_sums(is_candidate, tile_offsets)[tile_idx]
    )
    while (is_active := candidate_idx < tile_ends).any():
        probe_idx = probe_idx[is_active]
        candidate_idx = candidate_idx[is_active]
        tile_ends = tile_ends[is_active]
        unconnected = np.flatnonzero(
            roots[label_idx[probe_idx]] != roots[label_idx[candidate_idx]]
        )
        matched = unconnected[
            is_match(probe_idx[unconnected], candidate_idx[unconnected])
        ]
        roots = _union_components(
            roots, label_idx[probe_idx[matched]], label_idx[candidate_idx[matched]]
        )
        candidate_idx += 1
    is_non_root = roots != np.arange(len(roots))
    return pa.record_batch(
        {"src": labels[is_non_root], "dst": labels[roots[is_non_root]]}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left``, ``right`` pair and return every element's root, the smallest index in its component."""
    while (is_unconnected := roots[left] != roots[right]).any():
        left = roots[left[is_unconnected]]
        right = roots[right[is_unconnected]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
