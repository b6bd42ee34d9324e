"""Matching and clustering of title variants whose checkouts would be split in an exact-title ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, length, zeroifnull

from lendscope.functions.columns import with_pushdown_barrier
from lendscope.functions.titles import parse_isbns, normalize_text
from lendscope.operators.components import edges_by_shared_key, node_id, with_component
from lendscope.operators.joins import join_lookup
from lendscope.operators.rows import filter_titled, with_count
from lendscope.operators.similarity import SHINGLE_LENGTH, find_similar_texts
from lendscope.operators.totals import totals_by
from lendscope.sources.scratch import materialize


def title_variant_pairs(checkouts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return pairs of distinct titles whose normalized texts have a trigram similarity of at least ``threshold``.

    Similarity scores are exact, and pairs with similarity 1 are always found. The false negative probability
    at the threshold is below 0.5%. Titles are deduplicated by normalized text for the similarity search.
    """
    titles = (
        filter_titled(checkouts)
        .select("title")
        .distinct()
        .withColumn("text", with_pushdown_barrier(normalize_text("title")))
    )
    titles = materialize(titles.filter(length("text") >= SHINGLE_LENGTH), "title-texts")
    exact_matches = (
        titles.groupBy("text")
        .count()
        .filter("count > 1")
        .selectExpr("text", "text", "1D")
    )
    text_pairs = materialize(
        find_similar_texts(titles, threshold).union(exact_matches), "text-pairs"
    )

    pairs_with_left_title = join_lookup(
        titles.toDF("one", "text_a"), text_pairs, ["text_a"], spread_by=["one"]
    )
    title_pairs = join_lookup(
        pairs_with_left_title,
        titles.toDF("other", "text_b"),
        ["text_b"],
        spread_by=["one"],
    )
    return title_pairs.filter("text_a != text_b OR one < other").selectExpr(
        "least(one, other) AS title_a", "greatest(one, other) AS title_b", "similarity"
    )


def edition_clusters(checkouts: DataFrame) -> DataFrame:
    """Return each title with its cluster's label, size and total checkouts.

    Clusters are connected components of titles linked by shared ISBNs, labelled with their lexicographically
    smallest title. All-zero ISBNs are placeholders and create no edges.
    """
    editions = totals_by(with_count(filter_titled(checkouts)), "title", "isbn")
    editions = materialize(editions.withColumn("node", node_id("title")), "editions")
    edges = edges_by_shared_key(
        editions.select("node", explode(parse_isbns()).alias("key"))
    )

    title_totals = totals_by(editions, "node", "title", value="total_checkouts")
    members = materialize(with_component(title_totals, edges), "cluster-members")
    clusters = members.groupBy("component").agg(
        F.min("title").alias("cluster_title"),
        count("*").alias("cluster_size"),
        zeroifnull(F.sum("total_checkouts")).alias("cluster_checkouts"),
    )
    return join_lookup(
        members, materialize(clusters, "clusters"), ["component"], spread_by=["node"]
    ).select("title", "cluster_title", "cluster_size", "cluster_checkouts")
