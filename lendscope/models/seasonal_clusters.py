"""Cluster titles by seasonal borrowing pattern, such as winter, autumn or year-round."""

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, count, expr, get

from lendscope.domain import REPORTING_YEARS, YearRange
from lendscope.functions.columns import double_array_literal
from lendscope.functions.months import peak_month, sum_month_arrays
from lendscope.plans.seasonality import title_month_profiles
from lendscope.sources.scratch import materialize

_Centroids = dict[int, list[float]]

_log = logging.getLogger(__name__)


class SeasonalClusters(NamedTuple):
    """``titles`` has each title's cluster and squared distance; ``clusters`` has each cluster's size and centroid."""

    titles: DataFrame
    clusters: DataFrame


def seasonal_title_clusters(
    checkouts: DataFrame,
    years: YearRange = REPORTING_YEARS,
    k: int = 6,
    tolerance: float = 0.02,
    max_iterations: int = 100,
) -> SeasonalClusters:
    """Cluster long-lived titles with k-means on their share of checkouts in each calendar month.

    Clusters are initialized from ``k`` buckets of consecutive peak months, which MLlib's KMeans does not support.
    This makes the result deterministic and never worse than that baseline grouping. Training stops when the
    fraction of titles that would be reassigned is at most ``tolerance``, or with a warning after
    ``max_iterations``. Each iteration takes one scan.
    """
    profiles = materialize(
        title_month_profiles(checkouts, years).select(
            "title",
            peak_month("by_month").alias("peak_month"),
            expr("transform(by_month, total -> total / total_checkouts) AS profile"),
        ),
        "month-profiles",
    )
    cluster = expr(f"int((peak_month - 1) * {k} DIV 12)")
    centroids, _ = _update_centroids(profiles, cluster, cluster)
    for _ in range(max_iterations):
        next_cluster = _nearest_centroid(centroids) if centroids else cluster
        next_centroids, reassigned_fraction = _update_centroids(
            profiles, cluster, next_cluster
        )
        if reassigned_fraction <= tolerance:
            break
        cluster, centroids = next_cluster, next_centroids
    else:
        _log.warning(
            "The clusters were still changing after %d iterations.", max_iterations
        )

    centroid = get(
        array(*(double_array_literal(centroids.get(i, [])) for i in range(k))),
        "cluster_id",
    )
    titles = profiles.withColumn("cluster_id", cluster).withColumn(
        "mean_profile", centroid
    )
    distance = "aggregate(zip_with(profile, mean_profile, (a, b) -> a - b), 0D, (sum, gap) -> sum + gap * gap)"
    return SeasonalClusters(
        titles.selectExpr(
            "title", "peak_month", "cluster_id", f"{distance} AS distance"
        ),
        titles.groupBy("cluster_id", "mean_profile").agg(
            count("*").alias("num_titles")
        ),
    )


def _nearest_centroid(centroids: _Centroids) -> Column:
    cluster_ids = np.array(list(centroids), dtype=np.int32)
    centers = np.array(list(centroids.values()))

    @arrow_udf("int")
    def assign_cluster(profiles: pa.Array) -> pa.Array:
        points = profiles.flatten().to_numpy().reshape(-1, 1, centers.shape[1])
        return pa.array(
            cluster_ids[np.square(points - centers).sum(axis=2).argmin(axis=1)]
        )

    return assign_cluster("profile")


def _update_centroids(
    profiles: DataFrame, old_cluster: Column, new_cluster: Column
) -> tuple[_Centroids, float]:
    """Return the centroid of each ``new_cluster`` and the fraction of titles reassigned from their ``old_cluster``."""
    stats = (
        profiles.withColumns({"old": old_cluster, "new": new_cluster})
        .groupBy("new")
        .agg(
            sum_month_arrays("profile").alias("sums"),
            count("*").alias("size"),
            expr("count_if(old != new)").alias("moving"),
        )
        .collect()
    )
    centroids = {
        row.new: [total / row.size for total in row.sums] for row in sorted(stats)
    }
    return centroids, sum(row.moving for row in stats) / max(
        1, sum(row.size for row in stats)
    )
