"""Topic modeling of the catalog, based on titles and subject headings.

Catalog texts are short and cover a single subject, so the model is a mixture with one topic per item
rather than a blend of topics. It is fitted by classification EM: a naive Bayes model is trained on the
current assignments and then reassigns all items, including those without headings. Catalogers list the main
subject first, so topics are seeded with the most frequent leading words, which also makes runs reproducible.
Stop words are removed, and all other words are weighted by inverse document frequency (IDF).
"""

import logging
from typing import NamedTuple

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    expr,
    get,
    inline,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract_all,
    split,
    struct,
    when,
)

from lendscope.domain import REPORTING_YEARS, YearRange
from lendscope.functions.formats import material_group
from lendscope.functions.title_parts import (
    extract_distinctive_subtitle,
    strip_title_notes,
)
from lendscope.functions.titles import is_placeholder, normalize_work_title
from lendscope.models.naive_bayes import classify
from lendscope.operators.joins import join_lookup
from lendscope.operators.ranking import top_k_per_group
from lendscope.operators.rows import filter_dated_loans
from lendscope.operators.totals import totals_by
from lendscope.session import shuffle_partitions
from lendscope.sources.scratch import materialize

SMOOTHING = 0.1
WORDS_PER_TOPIC = 5
NO_TOPIC = "(no theme)"

_GROUP_KEYS = ["checkout_year", "material_group"]

_log = logging.getLogger(__name__)


class Topics(NamedTuple):
    """``items`` has the topic of each (title, subjects) pair; ``shares`` has each topic's checkout share over time."""

    items: DataFrame
    shares: DataFrame


def subject_topics(
    checkouts: DataFrame,
    years: YearRange = REPORTING_YEARS,
    k: int = 16,
    tolerance: float = 0.01,
    max_iterations: int = 50,
) -> Topics:
    """Fit up to ``k`` topics and compute each topic's share of checkouts by year and format group.

    An item is a distinct (title, subjects) pair, so best sellers get no extra weight in training. Topics are
    named after their most distinctive words. ``topic_id`` is null only for items with no words, and shares sum
    to 1 within each year and format group. Training stops when the fraction of reassigned items is at most
    ``tolerance``, or with a warning after ``max_iterations``.
    """
    # The collected list is bounded: at most one entry per year in the range and format group.
    items = materialize(
        totals_by(
            filter_dated_loans(checkouts, years),
            "title",
            "subjects",
            "checkout_year",
            material_group(),
        )
        .repartition(shuffle_partitions(checkouts.sparkSession), "title", "subjects")
        .groupBy("title", "subjects")
        .agg(collect_list(struct(*_GROUP_KEYS, "total_checkouts")).alias("cells"))
        .withColumns({"words": _words(), "item": monotonically_increasing_id()}),
        "catalog-words",
    )
    item_topics = items.join(
        _assign_topics(items, k, tolerance, max_iterations), "item", "left"
    ).fillna(NO_TOPIC, "theme")
    item_totals = item_topics.select("topic_id", "theme", inline("cells"))
    totals = totals_by(
        item_totals, "topic_id", "theme", *_GROUP_KEYS, value="total_checkouts"
    )
    share = col("total_checkouts") / F.sum("total_checkouts").over(
        Window.partitionBy(*_GROUP_KEYS)
    )
    return Topics(
        item_topics.select("title", "subjects", "topic_id", "theme"),
        totals.withColumn("share", share),
    )


def _assign_topics(
    items: DataFrame, k: int, tolerance: float, max_iterations: int
) -> DataFrame:
    """Assign a ``topic_id`` and ``theme`` to each ``item`` with at least one word."""
    tokens = items.select("item", posexplode("words").alias("place", "word"))
    idf = log((items.count() + 1) / count("*")).alias("weight")
    vocabulary = materialize(
        tokens.groupBy("word").agg(idf, expr("count_if(place = 0) AS led")),
        "vocabulary",
    )
    seeds = [
        row.word
        for row in vocabulary.filter("led > 0").orderBy(desc("led"), "word").take(k)
    ]
    if not seeds:
        return tokens.selectExpr(
            "item", "int(NULL) AS topic_id", "string(NULL) AS theme"
        )

    words = materialize(
        join_lookup(tokens, vocabulary.drop("led"), ["word"], spread_by=["item"]),
        "weighted-words",
    )
    initial_topic = nullif(array_position(lit(seeds), get("words", 0)), lit(0)) - 1
    labels = items.select("item", initial_topic.cast("int").alias("label"))
    for _ in range(max_iterations):
        assignments = materialize(
            classify(words.join(labels, "item"), len(seeds), SMOOTHING), "themes"
        )
        labels = assignments.selectExpr("item", "prediction AS label")
        if (
            assignments.selectExpr("avg(int(NOT label <=> prediction))").first()[0]
            <= tolerance
        ):
            break
    else:
        _log.warning(
            "The themes were still changing after %d iterations.", max_iterations
        )

    # Safe to broadcast: one row per topic.
    topic_names = broadcast(
        materialize(_build_topic_names(words.join(labels, "item")), "theme-names")
    )
    return labels.join(topic_names, "label").withColumnRenamed("label", "topic_id")


def _words() -> Column:
    """Extract distinct non-stop words from the headings, title and subtitle, in order. Skip placeholder titles."""
    title = concat_ws(
        " ",
        normalize_work_title(strip_title_notes("title")),
        extract_distinctive_subtitle(strip_title_notes("title")),
    )
    text = concat_ws(" ", lower("subjects"), when(~is_placeholder(), title))
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    return array_except(regexp_extract_all(text, lit(r"\p{L}{2,}"), 0), stop_words)


def _build_topic_names(words: DataFrame) -> DataFrame:
    """Name each ``label`` after the top words that are frequent in its topic and rare in others."""
    counts = words.groupBy("label", "word").count()
    scored = counts.withColumn(
        "telling", expr("pow(count, 2) / sum(count) OVER (PARTITION BY word)")
    )
    top_words = top_k_per_group(
        scored, ["label"], [desc("telling"), col("word")], WORDS_PER_TOPIC
    )
    topic_name = expr(
        "array_join(sort_array(collect_list((position, word))).word, ', ')"
    )
    return top_words.groupBy("label").agg(topic_name.alias("theme"))
