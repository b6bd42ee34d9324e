"""Near-duplicate text detection using Jaccard similarity over three-character shingles.

Candidate pairs go through four stages before the exact comparison. Only the first can cause false negatives:

1. MinHash banding (Broder 1997) assigns texts to buckets. Texts with identical shingle sets always collide.
2. Oversized buckets, caused by shared boilerplate, are split by their texts' rarest shingles (the prefix
   filter of Chaudhuri et al. 2006).
3. Buckets that are still oversized are tiled to distribute their comparisons across tasks.
4. Each shingle flips one bit of a text's fingerprint. Within the join, the Hamming distance between two
   fingerprints is a lower bound on the number of differing shingles (the bitmap filter of Sandes et al. 2017).

Shingles are compared by their 64-bit hashes.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    arrow_udf,
    col,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    transform,
    xxhash64,
)

from lendscope.functions.columns import with_pushdown_barrier
from lendscope.functions.titles import character_ngrams
from lendscope.operators.joins import join_lookup
from lendscope.session import shuffle_partitions
from lendscope.sources.scratch import materialize

SHINGLE_LENGTH = 3
HASHES_PER_BAND = 8
BUCKET_LIMIT = 200

_FINGERPRINT_COLUMNS = [f"bits_{word}" for word in range(4)]
# Keeps floating-point error from excluding a pair that meets a bound exactly.
_EPSILON = 1e-9


def find_similar_texts(
    texts: DataFrame,
    threshold: float,
    false_negative_rate: float = 0.005,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return similar pairs of distinct ``text`` values as ``text_a``, ``text_b`` and their exact ``similarity``.

    A pair exactly at ``threshold`` is missed with probability at most ``false_negative_rate``.
    More similar pairs are missed far less often.
    """
    if not 0.5 <= threshold <= 1:
        raise ValueError("The threshold must lie between 0.5 and 1.")
    band_miss_rate = 1 - threshold**HASHES_PER_BAND
    num_bands = (
        math.ceil(math.log(false_negative_rate, band_miss_rate))
        if band_miss_rate
        else 1
    )

    shingle_hashes = transform(
        character_ngrams("text", SHINGLE_LENGTH), lambda shingle: xxhash64(shingle)
    )
    signatures = materialize(
        texts.filter(length("text") >= SHINGLE_LENGTH)
        .select("text")
        .distinct()
        .repartition(shuffle_partitions(texts.sparkSession))
        .withColumn("pieces", with_pushdown_barrier(shingle_hashes))
        .withColumn("signed", _minhash_signature("pieces", num_bands))
        .select(
            monotonically_increasing_id().alias("id"), "text", "pieces", "signed.*"
        ),
        "signatures",
    )
    members = signatures.select(
        "id", "size", *_FINGERPRINT_COLUMNS, explode("buckets").alias("bucket")
    )
    oversized_buckets = _find_oversized_buckets(members, bucket_limit)
    if oversized_buckets.isEmpty():
        candidates = _join_candidate_pairs(members, members, ["bucket"], threshold)
    else:
        members = join_lookup(
            members, oversized_buckets, ["bucket"], spread_by=["id"], how="left"
        )
        small_bucket_members = members.filter("tiles IS NULL")
        split_members = _split_by_rare_shingles(
            _merge_overlapping_buckets(
                members.filter("tiles IS NOT NULL").drop("tiles")
            ),
            signatures,
            threshold,
        )
        candidates = _join_candidate_pairs(
            small_bucket_members, small_bucket_members, ["bucket"], threshold
        ).union(_generate_tiled_pairs(split_members, bucket_limit, threshold))

    pairs = materialize(candidates.distinct(), "candidate-pairs")
    for side, other_side in ("ab", "ba"):
        texts = signatures.selectExpr(
            *(
                f"{name} AS {name}_{side}"
                for name in ("id", "text", "pieces", "buckets")
            )
        )
        pairs = join_lookup(
            pairs, texts, [f"id_{side}"], spread_by=[f"id_{other_side}"]
        )
    # Merging buckets can pair texts that share no original bucket. Drop those so merging does not affect the result.
    return (
        pairs.filter(arrays_overlap("buckets_a", "buckets_b"))
        .withColumn(
            "shared",
            with_pushdown_barrier(size(array_intersect("pieces_a", "pieces_b"))),
        )
        .selectExpr(
            "text_a",
            "text_b",
            "shared / (size(pieces_a) + size(pieces_b) - shared) AS similarity",
        )
        .filter(col("similarity") >= threshold)
    )


def _minhash_signature(shingles_column: str, num_bands: int) -> Column:
    """Compute the ``size``, fingerprint and MinHash ``buckets`` of a non-empty shingle set."""
    rng = np.random.default_rng(0)
    multipliers, offsets = rng.integers(
        0, 2**32, (2, num_bands, HASHES_PER_BAND), dtype=np.uint32
    ) | np.uint32(1)
    weights = rng.integers(
        0, 2**64, (num_bands, HASHES_PER_BAND), dtype=np.uint64
    ) | np.uint64(1)
    fingerprint_schema = ", ".join(f"{word} bigint" for word in _FINGERPRINT_COLUMNS)

    @arrow_udf(f"size int, buckets array<bigint>, {fingerprint_schema}")
    def compute_signatures(shingle_hashes: pa.Array) -> pa.Array:
        sizes = shingle_hashes.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        hashes = shingle_hashes.flatten().to_numpy().astype(np.uint32)
        buckets = np.zeros((num_bands, len(sizes)), dtype=np.uint64)
        for band, row in np.ndindex(multipliers.shape):
            permuted = hashes * multipliers[band, row] + offsets[band, row]
            buckets[band] += np.minimum.reduceat(permuted, starts) * weights[band, row]
        buckets_per_text = pa.FixedSizeListArray.from_arrays(
            buckets.T.ravel().view(np.int64), num_bands
        )
        columns = {
            "size": pa.array(sizes, pa.int32()),
            "buckets": buckets_per_text.cast(pa.list_(pa.int64())),
        }
        for index, word in enumerate(_FINGERPRINT_COLUMNS):
            bits = (hashes // 64 % len(_FINGERPRINT_COLUMNS) == index).astype(
                np.int64
            ) << (hashes % 64)
            columns[word] = pa.array(np.bitwise_xor.reduceat(bits, starts))
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    return compute_signatures(shingles_column)


def _find_oversized_buckets(members: DataFrame, bucket_limit: int) -> DataFrame:
    """Return buckets with more than ``bucket_limit`` members, and the number of ``tiles`` of that size they need."""
    bucket_sizes = members.groupBy("bucket").count().filter(col("count") > bucket_limit)
    return materialize(
        bucket_sizes.selectExpr("bucket", f"ceil(count / {bucket_limit}) AS tiles"),
        "large-buckets",
    )


def _merge_overlapping_buckets(members: DataFrame) -> DataFrame:
    """Merge the oversized buckets into one if they overlap enough for this to yield fewer candidate pairs."""
    members = materialize(members, "crowded-members")
    merged_members = members.withColumn("bucket", lit(0)).distinct()
    unmerged_pair_count = (
        members.groupBy("bucket").count().selectExpr("sum(pow(count, 2))").first()[0]
    )
    return (
        merged_members if merged_members.count() ** 2 < unmerged_pair_count else members
    )


def _split_by_rare_shingles(
    members: DataFrame, signatures: DataFrame, threshold: float
) -> DataFrame:
    """Split each bucket into one sub-bucket per rare shingle (prefix filtering).

    With shingles sorted by ascending frequency, two similar texts share a shingle in their prefixes. For the
    smaller text, that shingle is within a shorter prefix, flagged as ``rarest``.
    """
    shingles = signatures.join(members.select("id").distinct(), "id").selectExpr(
        "id", "size", "explode(pieces) AS piece"
    )
    frequencies = materialize(shingles.groupBy("piece").count(), "piece-frequencies")
    prefix_shingles = (
        join_lookup(shingles, frequencies, ["piece"], spread_by=["id"])
        .withColumn(
            "rarity",
            row_number().over(Window.partitionBy("id").orderBy("count", "piece")),
        )
        .filter(col("rarity") <= col("size") * (1 - threshold) + 1 + _EPSILON)
        .withColumn(
            "rarest",
            col("rarity")
            <= col("size") * (1 - threshold) / (1 + threshold) + 1 + _EPSILON,
        )
        .select("id", "piece", "rarest")
    )
    split_members = (
        members.join(prefix_shingles, "id")
        .withColumn("bucket", xxhash64("bucket", "piece"))
        .drop("piece")
    )
    return materialize(split_members, "split-buckets")


def _generate_tiled_pairs(
    members: DataFrame, bucket_limit: int, threshold: float
) -> DataFrame:
    """Generate candidate pairs within each bucket, using a separate join key for each pair of tiles."""
    tiled = (
        join_lookup(
            members,
            _find_oversized_buckets(members, bucket_limit),
            ["bucket"],
            spread_by=["id"],
            how="left",
        )
        .fillna(1, "tiles")
        .withColumn("tile", pmod(xxhash64("id"), "tiles"))
    )
    left = tiled.filter("rarest").selectExpr(
        "*", "tile AS tile_a", "explode(sequence(0, tiles - 1)) AS tile_b"
    )
    right = tiled.selectExpr(
        "*", "tile AS tile_b", "explode(sequence(0, tiles - 1)) AS tile_a"
    )
    return _join_candidate_pairs(left, right, ["bucket", "tile_a", "tile_b"], threshold)


def _join_candidate_pairs(
    left: DataFrame, right: DataFrame, join_keys: list[str], threshold: float
) -> DataFrame:
    """Return ID pairs that match on ``join_keys`` and pass the size and bitmap filters, smaller shingle set first."""
    hamming_distance_sql = " + ".join(
        f"bit_count(a.{word} ^ b.{word})" for word in _FINGERPRINT_COLUMNS
    )
    distance_lower_bound = expr(
        f"greatest(abs(a.size - b.size), {hamming_distance_sql})"
    )
    max_distance = (
        expr("a.size + b.size") * ((1 - threshold) / (1 + threshold)) + _EPSILON
    )
    return (
        left.alias("a")
        .join(right.hint("merge").alias("b"), join_keys)
        .filter(
            expr("a.size < b.size OR (a.size = b.size AND a.id < b.id)")
            & (distance_lower_bound <= max_distance)
        )
        .selectExpr("a.id AS id_a", "b.id AS id_b")
    )
