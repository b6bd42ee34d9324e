"""Mix sources to target weights using pivotal sampling (dependent rounding).

A source with a sampling rate of 1.4 includes every document once, and a second time with probability 0.4.
Independent Bernoulli draws would miss the target due to sampling variance. Instead, documents are processed in
pairs, transferring probability between them until one reaches 0 or 1. Transfers are weighted by document size and
their direction is drawn to preserve each document's expectation, so the sampled word count stays on target
throughout. Each task rounds bounded groups of documents and passes each group's one unresolved document up a
reduction tree, until one per source remains.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from lendscope.llm.arrays import hash_combine
from lendscope.llm.documents import (
    WORD_PATTERN,
    join_on_row_key,
    pack_with_row_key,
    row_key,
    text,
    unpack_input,
)
from lendscope.operators.joins import join_lookup
from lendscope.operators.ordered import with_block_window_columns, with_sorted_blocks
from lendscope.sources.scratch import materialize

# Adds a non-negative ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

FAN_IN = 4096
_PROBABILITY_TOLERANCE = 1e-9


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up weights by source name, using ``default`` for unlisted sources."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("Weights cannot be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = when(lit(False), 0.0)
        for name, value in weights.items():
            weight = weight.when(col("source").eqNullSafe(name), float(value))
        return sources.withColumn("weight", weight.otherwise(float(default)))

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that repeats ``cycle`` over the sources in code point order, nulls last."""
    if not cycle or min(cycle) < 0:
        raise ValueError("Give at least one weight, and none that is negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        sort_columns = ["unnamed", "source"]
        blocks = with_sorted_blocks(
            sources.withColumn("unnamed", isnull("source")), sort_columns
        )
        ranked = with_block_window_columns(blocks, [], sort_columns, {"rank": lit(1)})
        weight = lit([float(value) for value in cycle])[(col("rank") - 1) % len(cycle)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``row``, the key for
    joining the plan to ``docs``.

    Sizes are word counts. ``budget`` times the total word count is allocated to sources by weight. Each ``target``
    is capped at ``max_copies`` times the source size, and the excess is redistributed. A source's last unresolved
    document is rounded to the nearest integer, so its word count is within half a document of the target.

    The result depends only on the rows and ``seed``, not on row order or partitioning. Null sources and ids are
    treated as ordinary values. Duplicate rows are rounded as one document, and rows without words get no copies.
    """
    if budget < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError("Need budget >= 0, max_copies >= 1 and fan_in >= 2")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("source")).alias("origin")
    word_count = regexp_count(text(), lit(WORD_PATTERN)).cast("long").alias("size")
    doc_sizes = materialize(
        docs.select(row_key("source"), source_key, word_count), "mix-sizes"
    )

    totals = doc_sizes.groupBy("origin.source").agg(
        F.sum("size").alias("source_size"), count("*").alias("source_rows")
    )
    sources = _with_targets(
        materialize(weighting(totals), "mix-sources"), budget, max_copies
    )
    lookup = sources.select(source_key, "source_size", "source_rows", "target")
    doc_rates = join_lookup(
        doc_sizes, lookup, ["origin"], spread_by=["row"]
    ).withColumn("rate", expr("if(size > 0, target / source_size, 0)"))
    max_source_rows = sources.agg(F.max("source_rows")).first()[0] or 0
    rounded_up = _round_fractions(doc_rates, max_source_rows, seed, fan_in).withColumn(
        "extra", lit(1)
    )
    return doc_rates.join(rounded_up, "row", "left").selectExpr(
        "row",
        "row.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "floor(rate) + nvl(extra, 0) AS copies",
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated as many times as :func:`plan_mix` specifies."""
    plan = plan_mix(docs, weighting, budget, max_copies, seed)
    copy_counts = materialize(
        plan.filter("copies > 0").select("row", "copies").distinct(), "mix-copies"
    )
    return unpack_input(
        join_on_row_key(pack_with_row_key(docs, "source"), copy_counts).selectExpr(
            "input", "explode(sequence(1, copies))"
        )
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    The words per unit of weight increase until uncapped sources absorb the excess from capped ones.
    """
    cap = col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_words_per_weight = (
            (total_words * budget - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), col("weight") * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _round_fractions(
    doc_rates: DataFrame, max_source_rows: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the ``row`` key of each document whose fractional copy count is rounded up."""
    candidates = (
        doc_rates.filter("rate > floor(rate)")
        .withColumn("ticket", xxhash64("row", lit(seed)))
        .groupBy(
            "origin",
            expr(f"pmod(ticket, ceil(source_rows / {fan_in}))").alias("node"),
            "row",
            "ticket",
        )
        .agg(
            F.sum("size").alias("mass"),
            F.max(expr("rate - floor(rate)")).alias("chance"),
        )
    )
    is_unresolved = col("chance").between(
        _PROBABILITY_TOLERANCE, 1 - _PROBABILITY_TOLERANCE
    )
    resolved, n_nodes = [], max_source_rows
    while True:
        level = candidates.groupBy("origin", "node").applyInArrow(
            _round_group_probabilities, candidates.schema.simpleString()
        )
        level = materialize(level, "mix-rounding")
        n_nodes = -(-n_nodes // fan_in)
        if n_nodes <= 1:
            return (
                reduce(DataFrame.union, resolved, level)
                .filter("chance >= 0.5")
                .select("row")
            )
        resolved.append(level.filter(~is_unresolved))
        candidates = level.filter(is_unresolved).withColumn(
            "node", expr(f"node DIV {fan_in}")
        )


def _round_group_probabilities(group: pa.Table) -> pa.Table:
    probabilities = pivotal_sample(
        *(group[name].to_numpy() for name in ("chance", "mass", "ticket"))
    )
    return group.drop_columns("chance").append_column("chance", pa.array(probabilities))


def pivotal_sample(
    probabilities: np.ndarray, sizes: np.ndarray, random_keys: np.ndarray
) -> np.ndarray:
    """Round all but one probability to 0 or 1, preserving each expectation and the sum of ``probabilities * sizes``.

    The unresolved entry (the pivot) is paired with the others in descending size order, so the final unresolved
    entry tends to be small. ``random_keys`` break ties and determine the direction of each transfer.
    """
    order = np.lexsort((random_keys, -sizes))
    draws = hash_combine(random_keys[order[:-1]], random_keys[order[1:]]) / 2.0**64
    probs, weights, (pivot, *others) = (
        probabilities.tolist(),
        sizes.tolist(),
        order.tolist(),
    )
    for other, draw in zip(others, draws.tolist()):
        max_gain = min(
            (1 - probs[pivot]) * weights[pivot], probs[other] * weights[other]
        )
        max_loss = min(
            probs[pivot] * weights[pivot], (1 - probs[other]) * weights[other]
        )
        transfer = max_gain if draw * (max_gain + max_loss) < max_loss else -max_loss
        probs[pivot] += transfer / weights[pivot]
        probs[other] -= transfer / weights[other]
        if _PROBABILITY_TOLERANCE <= probs[other] <= 1 - _PROBABILITY_TOLERANCE:
            pivot = other
    return np.array(probs)
