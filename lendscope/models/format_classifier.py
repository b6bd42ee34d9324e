"""Predict an item's format from its catalog text, for rows with a missing format code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    expr,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from lendscope.domain import TREND_FORMATS, TREND_OTHER_LABEL
from lendscope.functions.formats import material_group
from lendscope.models.naive_bayes import classify
from lendscope.models.results import ScoredPredictions
from lendscope.operators.rows import filter_titled
from lendscope.sources.scratch import materialize

ITEM_KEY = ("title", "creator", "publisher")

SMOOTHING = 0.1

_GROUPS = sorted([*TREND_FORMATS, TREND_OTHER_LABEL])


def missing_format_prediction(checkouts: DataFrame) -> ScoredPredictions:
    """Predict a format group for each distinct (title, creator, publisher), using only those three fields.

    ``known_group`` is the most frequent group among the item's rows. Items whose title length is divisible
    by five are held out, which keeps all items with the same title in the same split. The baseline always
    predicts the majority class of the training set.
    """
    featurized = _items(checkouts).withColumns(
        {"clues": _extract_feature_tokens(), "item": monotonically_increasing_id()}
    )
    items = materialize(featurized, "catalog-items")
    training = items.filter("NOT is_test AND known_group IS NOT NULL")
    # Safe to collect: one row per format group.
    class_counts = sorted(
        training.groupBy("known_group").count().collect(),
        key=lambda row: (-row["count"], row[0]),
    )
    groups = [group for group, _ in class_counts] or [TREND_OTHER_LABEL]

    if len(groups) == 1:
        scored = items.withColumn("prediction", lit(0))
    else:
        label = when(
            ~col("is_test"), array_position(lit(groups), col("known_group")) - 1
        )
        tokens = items.select(
            "item", label.alias("label"), posexplode("clues").alias("place", "word")
        )
        scored = items.join(
            classify(tokens.withColumn("weight", lit(1)), len(groups), SMOOTHING),
            "item",
        )

    predicted = get(lit(groups), col("prediction").cast("int")).alias("predicted_group")
    predictions = scored.select(*ITEM_KEY, "known_group", "is_test", predicted)
    accuracy = predictions.filter("is_test AND known_group IS NOT NULL").select(
        count("*").alias("test_items"),
        avg((col("known_group") == col("predicted_group")).cast("int")).alias(
            "model_accuracy"
        ),
        avg((col("known_group") == groups[0]).cast("int")).alias("baseline_accuracy"),
    )
    return ScoredPredictions(predictions, accuracy)


def _items(checkouts: DataFrame) -> DataFrame:
    group_counts = array(*(count_if(col("vote") == group) for group in _GROUPS))
    most_frequent_group = element_at(
        lit(_GROUPS), expr("int(array_position(votes, array_max(votes)))")
    )
    return (
        filter_titled(checkouts)
        .withColumn("vote", when(col("material_type").isNotNull(), material_group()))
        .groupBy(*ITEM_KEY)
        .agg(group_counts.alias("votes"))
        .select(
            *ITEM_KEY,
            when(array_max("votes") > 0, most_frequent_group).alias("known_group"),
            expr("length(title) % 5 = 0 AS is_test"),
        )
    )


def _extract_feature_tokens() -> Column:
    """Extract word and word-shape features, since capitalization, punctuation and name order vary by format."""

    def extract_tokens(prefix: str, text: Column, pattern: str) -> Column:
        matches = regexp_extract_all(coalesce(text, lit("(none)")), lit(pattern), 0)
        return transform(matches, lambda match: concat(lit(f"{prefix} "), match))

    def to_word_shape(column: str) -> Column:
        return regexp_replace(
            regexp_replace(column, r"\p{Lu}[\p{L}\p{M}]*", "A"),
            r"[\p{L}\p{M}\p{N}&&[^A]]+",
            "a",
        )

    tokens = concat(
        extract_tokens("title", lower("title"), r"[\[(]\p{L}+|[^\p{L}\p{N}\s]"),
        extract_tokens("title shape", to_word_shape("title"), r"\S+(?:\s+\S+){0,2}"),
        extract_tokens("creator shape", to_word_shape("creator"), r"(?s)\A.*"),
        extract_tokens("publisher", lower("publisher"), r"\p{L}+|,"),
        array(lit("item")),
    )
    return array_distinct(tokens)
