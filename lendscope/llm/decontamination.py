"""Benchmark contamination detection with spaced seeds, using only built-in Spark functions.

Tokens are lowercased alphanumeric runs, so matching ignores case, punctuation and formatting. A document overlaps
a benchmark item if an aligned span of ``window`` tokens has at most ``substitutions`` mismatches.

A mask selects some positions of a short span and ignores the others; a seed is the hash of the selected tokens.
For any placement of the substitutions, at least one mask avoids them all, so there are no false negatives.
Document seeds are prefiltered with a bounded-size Bloom filter. The few remaining candidates are joined with the
benchmark seeds, and each hit is verified against the surrounding tokens.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    col,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    lower,
    split,
    transform,
    xxhash64,
    zeroifnull,
)

from lendscope.llm.bloom import split_by_bloom_filter
from lendscope.llm.documents import (
    join_on_row_key,
    pack_with_row_key,
    row_key,
    text,
    unpack_input,
)
from lendscope.operators.joins import join_lookup
from lendscope.sources.scratch import materialize

_SEPARATOR_PATTERN = r"[^a-z\p{L}\p{M}\p{N}]+"


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and seed masks, validated to detect every overlap. A 0 in a mask is an ignored position."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "110011111", "11101001011")

    def __post_init__(self) -> None:
        if not self.masks or any(
            mask[0] + mask[-1] != "11" or len(mask) > self.window for mask in self.masks
        ):
            raise ValueError("Masks must fit the window, and begin and end with 1")
        placements = [
            {shift + position for position in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {mismatches}"
                )

    @property
    def shortest(self) -> int:
        """The minimum number of tokens needed to produce a seed."""
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """The maximum offset of a seed from the start of a window that contains it."""
        return self.window - self.shortest


def find_benchmark_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``row``, ``item_id``, ``first_token`` and ``last_token`` for each overlapping document-item pair.

    ``benchmark_df`` has ``item_id`` and ``text``. ``row.doc_id`` identifies the document; token positions are 0-based.
    Items too short for a window must match exactly and in full. Null items and items shorter than every mask
    never match. Passages shared by several items are attributed to the smallest ``item_id``.
    """
    item_seeds_df = _extract_seeds(
        benchmark_df.select("item_id", text()), seeds, padding=1
    )
    seed_index_df = materialize(
        _with_context(item_seeds_df, seeds)
        .groupBy("seed", "context", "needed")
        .agg(F.min("item_id").alias("item_id")),
        "benchmark-seeds",
    )
    candidates_df = split_by_bloom_filter(
        _extract_seeds(docs_df.select(row_key(), text()), seeds, padding=0),
        seed_index_df,
        "seed",
    ).possible
    probes_df = _with_context(candidates_df, seeds).selectExpr(
        "row", "place", "seed", "context AS seen"
    )
    probes_df = materialize(probes_df, "seed-probes")

    match_positions_sql = (
        "array_compact(transform(seen, (token, i) -> if(token = context[i], i, NULL)))"
    )
    window_starts_sql = f"filter(sequence(0, size(same) - needed), i -> same[i + needed - 1] - same[i] < {seeds.window})"
    return (
        join_lookup(probes_df, seed_index_df, ["seed"], spread_by=["row", "place"])
        .withColumn("same", expr(match_positions_sql))
        .selectExpr(
            "*",
            f"explode(if(size(same) >= needed, {window_starts_sql}, NULL)) AS opener",
        )
        .groupBy("row", "item_id")
        .agg(
            F.min(expr(f"place - {seeds.lead} + same[opener]")).alias("first_token"),
            F.max(expr(f"place - {seeds.lead} + same[opener + needed - 1]")).alias(
                "last_token"
            ),
        )
    )


def flag_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` (the number of overlapping items) and ``first_item`` (their smallest ID).

    Each row is checked on its own text, even if its ID is null or duplicated. Texts without tokens are not flagged.
    """
    joined_df = join_on_row_key(
        pack_with_row_key(docs_df),
        _find_contaminated_rows(docs_df, benchmark_df, seeds),
        "left",
    )
    return unpack_input(
        joined_df,
        contaminated=isnotnull("n_items"),
        n_items=zeroifnull("n_items"),
        first_item=col("first_item"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag and return the rest unchanged."""
    return unpack_input(
        join_on_row_key(
            pack_with_row_key(docs_df),
            _find_contaminated_rows(docs_df, benchmark_df, seeds).select("row"),
            "left_anti",
        )
    )


def _find_contaminated_rows(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    overlaps_by_row = find_benchmark_overlaps(docs_df, benchmark_df, seeds).groupBy(
        "row"
    )
    return materialize(
        overlaps_by_row.agg(
            count("*").alias("n_items"), F.min("item_id").alias("first_item")
        ),
        "contaminated",
    )


def _extract_seeds(texts_df: DataFrame, seeds: SpacedSeeds, padding: int) -> DataFrame:
    """Emit one ``seed`` per token position (``place``) and mask, along with the text's hashed ``tokens``.

    Tokens are padded at both ends to keep context slices in bounds, with different values for documents and items.
    Spark's generated code references the token array from each exploded row without copying it.
    """
    token_hashes = transform(
        array_remove(split(lower("text"), _SEPARATOR_PATTERN), ""),
        lambda token: xxhash64(token),
    )
    left_pad, right_pad = (
        array_repeat(lit(padding).cast("long"), size)
        for size in (seeds.lead, seeds.window)
    )
    seed_hashes = (
        xxhash64(
            lit(mask_id),
            *(
                col("tokens")[col("place") + (seeds.lead + offset)]
                for offset in _mask_positions(mask)
            ),
        )
        for mask_id, mask in enumerate(seeds.masks)
    )
    return (
        texts_df.withColumn("tokens", concat(left_pad, token_hashes, right_pad))
        .withColumn("n_tokens", F.size("tokens") - (seeds.lead + seeds.window))
        .withColumn(
            "place",
            expr(f"explode(sequence(0, greatest(n_tokens - {seeds.shortest}, 0)))"),
        )
        .withColumn("seed", explode(array(*seed_hashes)))
    )


def _with_context(df: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Add ``context`` (the tokens of all windows that can contain the seed) and ``needed`` (matches per window)."""
    context = F.slice("tokens", col("place") + 1, seeds.lead + seeds.window)
    min_matches = least("n_tokens", lit(seeds.window - seeds.substitutions))
    return df.withColumns({"context": context, "needed": min_matches})
