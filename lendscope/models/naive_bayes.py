"""Multinomial naive Bayes that keeps its counts in a DataFrame, so it scales to any vocabulary size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendscope.operators.joins import join_lookup
from lendscope.sources.scratch import materialize


def classify(words: DataFrame, n_classes: int, smoothing: float) -> DataFrame:
    """Train on the labeled items, and return the ``label`` and a ``prediction`` for every ``item``.

    ``words`` has one row per ``word`` of each item, with a positive ``weight`` and its zero-based position in
    ``place``. Labels are zero-based, and at least one item must be labeled. Out-of-vocabulary words are ignored,
    and ties go to the first class. Only a few totals per class are collected to the driver.
    """
    classes = range(n_classes)
    counts = (
        words.filter("label IS NOT NULL")
        .groupBy("word")
        .agg(
            expr(
                f"array({', '.join(f'sum(if(label = {k}, weight, 0))' for k in classes)})"
            ).alias("weights"),
            expr(
                f"array({', '.join(f'count_if(label = {k} AND place = 0)' for k in classes)})"
            ).alias("items"),
        )
    )
    counts = materialize(counts, "word-counts")
    class_total_exprs = (f"(sum(weights[{k}]), sum(items[{k}]))" for k in classes)
    vocab_size, *totals = counts.selectExpr("count(*)", *class_total_exprs).first()

    log_likelihoods = (
        f"ln((weights[{k}] + {smoothing}D) / {weight + smoothing * vocab_size}D)"
        for k, (weight, _) in enumerate(totals)
    )
    model = counts.selectExpr(
        "word", f"array({', '.join(log_likelihoods)}) AS evidence"
    )
    scores = (
        (
            f"{math.log(n_items)}D + coalesce(sum(weight * evidence[{k}]), 0)"
            if n_items
            else "double('-inf')"
        )
        for k, (_, n_items) in enumerate(totals)
    )
    return (
        join_lookup(words, model, ["word"], spread_by=["item"], how="left")
        .groupBy("item", "label")
        .agg(expr(f"array({', '.join(scores)})").alias("scores"))
        .selectExpr(
            "item",
            "label",
            "int(array_position(scores, array_max(scores))) - 1 AS prediction",
        )
    )
