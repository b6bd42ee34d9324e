"""Token-based catalog search, as an alternative to exact phrase matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    zeroifnull,
)

from lendscope.functions.columns import with_pushdown_barrier
from lendscope.operators.joins import join_lookup
from lendscope.operators.ordered import with_block_window_columns, with_sorted_blocks
from lendscope.operators.rows import filter_titled, with_count
from lendscope.operators.totals import totals_by


def title_word_search(checkouts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """For each rule, find the titles in its formats that contain every word of its phrase, ranked by checkouts.

    Matching ignores case, punctuation, word order and the rule's match type. ``is_literal`` flags titles that also
    contain the exact phrase. The join key is each rule's longest word, which limits the candidate pairs. Matches
    are ranked in blocks because a common word can match a large part of the catalog.
    """
    queries = (
        watchlist.select(
            "rule_id", "phrase", "formats", _words("phrase").alias("wanted")
        )
        .filter("size(wanted) > 0")
        .withColumn(
            "word",
            expr("array_max(transform(wanted, word -> (length(word), word))).word"),
        )
    )
    item_totals = totals_by(
        with_count(filter_titled(checkouts)), "title", "material_type"
    )
    postings = item_totals.withColumn(
        "words", with_pushdown_barrier(_words("title"))
    ).withColumn("word", explode("words"))
    hits = (
        join_lookup(postings, queries, ["word"], spread_by=["title"])
        .filter(
            "(formats IS NULL OR array_contains(formats, material_type)) AND size(array_except(wanted, words)) = 0"
        )
        .groupBy("rule_id", "title", expr("contains(title, phrase) AS is_literal"))
        .agg((-zeroifnull(F.sum("total_checkouts"))).alias("negated_total"))
    )
    sort_keys = ["negated_total", "title"]
    ranked = with_block_window_columns(
        with_sorted_blocks(hits, ["rule_id", *sort_keys]),
        ["rule_id"],
        sort_keys,
        {"position": lit(1)},
    )
    return ranked.selectExpr(
        "rule_id",
        "title",
        "-negated_total AS total_checkouts",
        "position",
        "is_literal",
    )


def _words(text_col: str) -> Column:
    return array_distinct(regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{N}]+"), 0))
