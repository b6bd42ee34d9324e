"""Tests comparing the scalable operators with brute-force results on skewed keys and edge cases."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, spark_partition_id

from lendscope.operators.components import connected_components
from lendscope.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    salted_join,
)
from lendscope.operators.ordered import with_block_window_columns, with_sorted_blocks
from lendscope.operators.similarity import find_similar_texts
from lendscope.session import session_settings
from tests.support import assert_rows, make_df, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have key 0 and some have a null key."""
    return spark.range(6000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 101, 1)) AS key"
    )


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_broadcast_size_is_measured_in_bytes(spark):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        assert fits_broadcast(spark.range(20))
        assert not fits_broadcast(spark.range(1).selectExpr("repeat('x', 5000)"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, skewed, as_if_large, how
):
    lookup_df = spark.range(80).selectExpr("id % 60 AS key", "id AS value")
    joined_df = salted_join(skewed, lookup_df, ["key"], spread_by=["id"], how=how)
    assert_rows(joined_df, collect_tuples(skewed.join(lookup_df, "key", how)))
    assert max_partition_size(joined_df) < joined_df.count() / 2


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_block_window_matches_native_window(skewed, as_if_large, keys):
    df = skewed.withColumn("moment", F.hash("id"))
    blocks_df = with_sorted_blocks(df, [*keys, "moment", "id"], rows_per_block=64)
    assert blocks_df.groupBy("block").count().agg(F.max("count")).first()[0] <= 64

    actual_df = with_block_window_columns(
        blocks_df,
        keys,
        ["moment", "id"],
        {"so_far": col("id")},
        {"following": col("id")},
    )
    window = Window.partitionBy(*keys).orderBy("moment", "id")
    assert_rows(
        actual_df,
        collect_tuples(
            df.select("*", F.sum("id").over(window), lead("id").over(window))
        ),
    )


def make_graphs():
    rng = random.Random(5)
    nodes = rng.sample(range(10**9), 2000)
    return {
        "chain": list(itertools.pairwise(nodes)),
        "star": [(max(nodes), node) for node in nodes],
        "scattered": [tuple(rng.choices(nodes, k=2)) for _ in range(1100)] * 2
        + [(-1, -1)],
    }


@pytest.mark.parametrize("shape", make_graphs())
def test_connected_components_match_depth_first_search(spark, as_if_large, shape):
    edges = make_graphs()[shape]
    neighbors = {}
    for src, dst in edges:
        if src != dst:
            neighbors.setdefault(src, []).append(dst)
            neighbors.setdefault(dst, []).append(src)
    expected = {}
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in expected:
                expected[node] = root
                stack += neighbors[node]

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        components = connected_components(
            make_df(spark, edges, "src bigint, dst bigint"), edges_per_chunk=200
        )
    assert_rows(components, list(expected.items()))


def jaccard(left, right):
    left, right = (
        {text[i : i + 3] for i in range(len(text) - 2)} for text in (left, right)
    )
    return len(left & right) / len(left | right)


def test_splitting_and_tiling_oversized_buckets_preserves_all_pairs(spark):
    rng = random.Random(9)
    suffixes = {
        "".join(rng.choices("abcdé漢", k=rng.randrange(1, 9))) for _ in range(250)
    }
    texts = [
        *(f"annual report of the harbor board {suffix}" for suffix in suffixes),
        "aaa",
        "aaaa",
    ]
    expected = {
        pair: jaccard(*pair)
        for pair in itertools.combinations(sorted(texts), 2)
        if jaccard(*pair) >= 0.8
    }
    df = make_df(
        spark, [(text,) for text in [*texts, *texts[:9], "", "ab", None]], "text string"
    )

    def find_pairs(bucket_limit):
        pairs = collect_tuples(find_similar_texts(df, 0.8, bucket_limit=bucket_limit))
        return sorted((tuple(sorted(pair)), similarity) for *pair, similarity in pairs)

    actual = find_pairs(bucket_limit=8)
    assert actual == find_pairs(bucket_limit=1000)
    assert set(actual) <= set(expected.items())
    assert len(set(actual)) == len(actual) >= 0.98 * len(expected) > 1000
    assert (("aaa", "aaaa"), 1.0) in actual
