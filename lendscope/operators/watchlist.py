"""Title matching against watchlist phrase rules without a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lendscope.operators.joins import join_lookup

# Length of a phrase's anchor n-gram in bytes. Shorter phrases use a single-byte anchor.
_ANCHOR_BYTES = 4

_RULE_MATCH_SQL = """
    CASE match_kind
        WHEN 'contains' THEN contains(title, phrase)
        WHEN 'prefix' THEN startswith(title, phrase)
        WHEN 'equals' THEN title = phrase
    END
    AND (formats IS NULL OR array_contains(formats, material_type))
"""


def match_series(
    items: DataFrame, watchlist: DataFrame, item_key: Sequence[str]
) -> DataFrame:
    """Return one row per item and series with a rule that matches the item's ``title`` and ``material_type``.

    A title that contains a phrase contains all its n-grams. Each rule is therefore keyed by the hash of one
    n-gram, its anchor. Titles are joined to rules on all their n-gram hashes, and only those candidate rules
    are fully evaluated. N-grams are taken from the UTF-8 bytes, which allow constant-time indexing.

    Items must be unique by ``item_key``. Aggregate rows first so that a popular title is matched only once.
    """
    title_ngrams = (
        items.withColumn("bytes", col("title").cast("binary"))
        .withColumn("width", expr(f"explode(array(1, {_ANCHOR_BYTES}))"))
        .withColumn("start", expr("explode(sequence(1, length(bytes)))"))
        .withColumn("anchor", expr("xxhash64(substring(bytes, start, width))"))
    )
    candidates = join_lookup(
        title_ngrams, _with_rule_anchors(watchlist), ["anchor"], spread_by=item_key
    )
    return (
        candidates.filter(_RULE_MATCH_SQL)
        .select(*items.columns, "series_name")
        .distinct()
    )


def _with_rule_anchors(watchlist: DataFrame) -> DataFrame:
    """Return the rules that have a non-empty phrase, with their ``anchor`` join key.

    Using the minimum n-gram hash reduces collisions between phrases with a common prefix.
    """
    return (
        watchlist.filter("phrase != ''")
        .withColumn("bytes", col("phrase").cast("binary"))
        .withColumn(
            "width", expr(f"if(length(bytes) < {_ANCHOR_BYTES}, 1, {_ANCHOR_BYTES})")
        )
        .withColumn("starts", expr("sequence(1, length(bytes) - width + 1)"))
        .withColumn(
            "anchor",
            expr(
                "array_min(transform(starts, start -> xxhash64(substring(bytes, start, width))))"
            ),
        )
        .select("anchor", "series_name", "match_kind", "phrase", "formats")
    )
