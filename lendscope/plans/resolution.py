"""Entity resolution: group titles into works across formats, spellings and creator name variants."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    length,
    lit,
    posexplode,
    replace,
    struct,
    when,
    xxhash64,
)

from lendscope.functions.columns import with_pushdown_barrier
from lendscope.functions.title_parts import (
    extract_creator,
    extract_distinctive_subtitle,
    extract_volume_numbers,
    strip_title_notes,
)
from lendscope.functions.titles import (
    creator_key,
    is_placeholder,
    strip_accents,
    normalize_work_title,
)
from lendscope.operators.components import edges_by_shared_key, node_id, with_component
from lendscope.operators.joins import join_lookup
from lendscope.operators.ranking import count_total_frequencies
from lendscope.operators.rows import filter_loans, filter_titled
from lendscope.operators.totals import totals_by
from lendscope.session import shuffle_partitions
from lendscope.sources.scratch import materialize

# A single-character edit counts as a typo only if it is at most this fraction of the name's length.
# In shorter names it is treated as a different word.
MAX_TYPO_RATIO = 1 / 8


def work_resolution(checkouts: DataFrame) -> DataFrame:
    """Resolve titles to works and rank the works by total checkouts.

    An edition is identified by its name (including any distinctive subtitle), the volume numbers found anywhere in
    the title, and its creator, all normalized for case, accents, whitespace and name order. Editions with the same
    creator and volume are merged if their names are equal or differ by one typo. A name without a subtitle is merged
    with a subtitled work, and editions without a creator with a credited work, but only if exactly one candidate
    matches. A work therefore never has multiple creators or volumes. Placeholder titles are excluded.

    Returns one row per work and title. Each work is labeled with its most borrowed title and creator spelling.
    Works with equal totals share a rank.
    """
    title_variants = materialize(_aggregate_title_variants(checkouts), "spellings")
    editions = materialize(
        title_variants.select("node", "main", "name", "volume", "author").distinct(),
        "editions",
    )
    # Most editions are their own component's representative, so only the rest need to be in the lookup.
    merged_editions = _cluster_editions(editions).filter("component != node")
    members = join_lookup(
        title_variants,
        merged_editions,
        ["node"],
        spread_by=["title", "creator"],
        how="left",
    )
    titles = materialize(
        members.groupBy(coalesce("component", "node").alias("component"), "title").agg(
            F.sum("total_checkouts").alias("title_checkouts"),
            expr(
                "min((-total_checkouts, creator)) FILTER (WHERE creator IS NOT NULL)"
            ).alias("credit"),
        ),
        "work-titles",
    )
    works = materialize(
        titles.groupBy("component").agg(
            expr("min((-title_checkouts, title)).title").alias("work_title"),
            expr("min(credit).creator").alias("work_creator"),
            count("*").alias("work_titles"),
            F.sum("title_checkouts").alias("total_checkouts"),
        ),
        "works",
    )
    labeled_titles = join_lookup(titles, works, ["component"], spread_by=["title"])
    return join_lookup(
        labeled_titles,
        count_total_frequencies(works, []),
        ["total_checkouts"],
        spread_by=["title"],
    ).selectExpr(
        "lower(hex(component)) AS work_id",
        "above + 1 AS work_rank",
        "work_title",
        "work_creator",
        "work_titles",
        "total_checkouts AS work_checkouts",
        "title",
        "title_checkouts",
    )


def _aggregate_title_variants(checkouts: DataFrame) -> DataFrame:
    """Sum checkouts per raw title and creator, and add the normalized edition fields and ``node`` ID."""
    totals = totals_by(
        filter_loans(filter_titled(checkouts).filter(~is_placeholder())),
        "title",
        "creator",
    )
    return (
        totals.repartition(shuffle_partitions(checkouts.sparkSession))
        .withColumn("text", with_pushdown_barrier(strip_accents("title")))
        .filter(normalize_work_title("text") != "")
        .withColumn("proper", with_pushdown_barrier(strip_title_notes("text")))
        .withColumn("main", with_pushdown_barrier(normalize_work_title("proper")))
        .withColumn(
            "name",
            with_pushdown_barrier(
                concat_ws(" ", "main", extract_distinctive_subtitle("proper"))
            ),
        )
        .withColumn("volume", extract_volume_numbers("name", "text"))
        .withColumns(
            {col_name: replace(col_name, lit(" ")) for col_name in ("main", "name")}
        )
        .withColumn(
            "author",
            creator_key(coalesce(strip_accents("creator"), extract_creator("text"))),
        )
        .withColumn("node", node_id("main", "name", "volume", "author"))
        .drop("text", "proper")
    )


def _cluster_editions(editions: DataFrame) -> DataFrame:
    """Map each edition's ``node`` to the ``component`` that identifies its work."""
    variants = _find_shared_variants(editions)
    edges = edges_by_shared_key(
        variants.select("node", struct("variant", "author").alias("key"))
    )
    members = materialize(with_component(editions, edges), "edition-works")

    subtitled_component = when(col("name") != col("main"), col("component"))
    subtitle_matches = (
        members.groupBy("main", "volume", "author")
        .agg(
            expr("min(component) FILTER (WHERE name = main)").alias("home"),
            when(
                F.min(subtitled_component) == F.max(subtitled_component),
                F.min(subtitled_component),
            ).alias("component"),
        )
        .dropna(subset=["home", "component"])
    )
    component_mapping = subtitle_matches.groupBy("component").agg(
        F.min("home").alias("home")
    )
    members = _reassign_components(
        members.select("node", "component"), component_mapping
    )
    return _reassign_components(
        members,
        _match_uncredited_components(
            variants.join(members.select("node", "component"), "node")
        ),
    )


def _match_uncredited_components(variants: DataFrame) -> DataFrame:
    """Map each uncredited ``component`` to a credited one (``home``) if the match is unambiguous.

    Exact name matches take precedence over fuzzy matches.
    """
    candidates = (
        variants.filter("author != ''")
        .groupBy("variant", col("is_name").alias("offers_name"))
        .agg(F.min("component").alias("first"), F.max("component").alias("last"))
    )
    return (
        join_lookup(
            variants.filter("author = ''"),
            materialize(candidates, "credited-variants"),
            ["variant"],
            ["node"],
        )
        .withColumn("is_equal", expr("is_name AND offers_name"))
        .groupBy("component")
        .agg(
            expr("min((NOT is_equal, first)).first AS home"),
            expr("max((is_equal, last)).last AS rival"),
        )
        .filter("home = rival")
        .drop("rival")
    )


def _reassign_components(members: DataFrame, component_mapping: DataFrame) -> DataFrame:
    joined = join_lookup(
        members,
        materialize(component_mapping, "work-homes"),
        ["component"],
        spread_by=["node"],
        how="left",
    )
    return materialize(
        joined.withColumn("component", coalesce("home", "component")).drop("home"),
        "edition-works",
    )


def _find_shared_variants(editions: DataFrame) -> DataFrame:
    """Return each name ``variant`` that an edition shares with another edition of the same volume.

    Uses symmetric delete matching: two names that differ by one deletion, insertion, substitution or transposition
    become equal after deleting at most one character from each, which avoids pairwise comparison.

    There is one variant per character, so variants are generated once per distinct name, shuffled once and
    materialized only if shared. Editions with the same name match on the name itself. Regardless of their number,
    a variant's window partition contains only the distinct names within one deletion of it.
    """
    keyed_editions = editions.withColumn("name_key", xxhash64("name", "volume"))
    name_counts = keyed_editions.groupBy("name_key", "name", "volume").count()
    names_per_variant = count("*").over(Window.partitionBy("variant"))
    common_variants = (
        name_counts.select("*", posexplode(_variant_hashes("name")))
        .filter((col("pos") == 0) | (length("name") * MAX_TYPO_RATIO >= 1))
        .selectExpr(
            "name_key",
            "xxhash64(col, volume) AS variant",
            "if(pos = 0, count, 0) AS namesakes",
        )
        .withColumn("holders", names_per_variant)
        .filter("holders > 1 OR namesakes > 1")
        .selectExpr("name_key", "variant", "namesakes > 0 AS is_name")
    )
    shared_variants = join_lookup(
        keyed_editions,
        materialize(common_variants, "common-variants"),
        ["name_key"],
        spread_by=["node"],
    )
    return materialize(
        shared_variants.select("node", "author", "variant", "is_name"),
        "shared-variants",
    )


def _variant_hashes(name_col: str) -> Column:
    """Return the hash of a name followed by the hashes of its single-character deletions, in linear time.

    The hash is a sum of (character, position) terms, so a deletion changes only the terms from that position onward.
    Only the first character of a repeated run is deleted, since the others would produce duplicate variants.
    """

    def compute_prefix_sums(
        code_points: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        mixed = code_points << 32 | positions.astype(np.uint32)
        # Multipliers from the SplitMix64 generator.
        for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            mixed = (mixed ^ mixed >> 31) * np.uint64(multiplier)
        return np.append(np.uint64(0), np.cumsum(mixed))

    @arrow_udf("array<bigint>")
    def compute_hashes(names: pa.Array) -> pa.Array:
        texts = names.to_pylist()
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        offsets = np.cumsum([0, *map(len, texts)])
        start, end = (
            np.repeat(bound, np.diff(offsets)) for bound in (offsets[:-1], offsets[1:])
        )
        idx = np.arange(len(code_points))
        prefix_sums = compute_prefix_sums(code_points, idx - start)
        shifted_sums = compute_prefix_sums(code_points, idx - start - 1)
        deletion_hashes = (
            prefix_sums[idx]
            - prefix_sums[start]
            + shifted_sums[end]
            - shifted_sums[idx + 1]
        )
        run_starts = np.flatnonzero(
            (idx == start) | (code_points != np.roll(code_points, 1))
        )
        run_offsets = np.searchsorted(run_starts, offsets)
        values = np.insert(
            deletion_hashes[run_starts], run_offsets[:-1], np.diff(prefix_sums[offsets])
        )
        return pa.ListArray.from_arrays(
            run_offsets + np.arange(len(run_offsets)), values.view(np.int64)
        )

    return compute_hashes.asNondeterministic()(name_col)
