"""Toxicity scoring with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

Unlabelled text is a mix of non-toxic text and a known fraction of toxic text, the class prior. The negative-class
risk can therefore be estimated without negative labels: take the loss of classifying unlabelled text as non-toxic and
subtract the prior-weighted loss on toxic examples. A negative estimate signals overfitting and triggers gradient ascent.

A few words can make a long text toxic, so features are log-scaled word and stem counts, not relative frequencies.
Feature selection first uses corpus-wide counts to find cues: features significantly overrepresented in toxic examples.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, zeroifnull

from lendscope.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    struct_array,
)
from lendscope.llm.documents import text, make_text_udf, unpack_input
from lendscope.llm.features import (
    SparseRows,
    count_features,
    count_features_in_chunks,
    document_frequencies,
    sample_by_label,
)
from lendscope.llm.words import hash_spans, split_words

MAX_EXAMPLES = 20_000
FEATURE_BITS = 24
STEM_BYTES = (4, 5, 6, 7)

# Minimum log-likelihood ratio for selecting a feature; reached by chance about 1 time in 10,000.
_SIGNIFICANCE_THRESHOLD = 7.0
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1
_REGULARIZATION = 1e-5


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model holding the sorted ids of the selected features (``cues``), their weights and a bias."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return a toxicity score from 0 to 1 for each text."""
        return pa.array(
            _predict_scores(
                _extract_selected_features(self.cues, texts), self.weights, self.bias
            )
        )


def fit_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit on the ``text`` of confirmed ``toxic`` rows and ``unlabelled`` rows whose toxic fraction is ``prior``.

    Features are selected using all rows, and weights are fitted on at most ``max_examples`` distinct texts from
    each DataFrame. If either DataFrame is empty or the prior is 0, the model scores every text as the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share between 0 and 1")
    toxic = toxic.select(lit(1).alias("label"), text())
    unlabelled = unlabelled.select(lit(0).alias("label"), text())
    n_toxic = toxic.count()
    n_unlabelled = unlabelled.count()
    if not (n_toxic and n_unlabelled and prior):
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), _log_odds(prior))

    feature_ids = _select_features(toxic, unlabelled, n_toxic / n_unlabelled, prior)

    def featurize(texts: pa.Array) -> pa.Array:
        vectors = _extract_selected_features(feature_ids, texts)
        return list_array(
            struct_array(cue=vectors.features, value=vectors.values), vectors.offsets
        )

    sample = sample_by_label(toxic.union(unlabelled), max_examples)
    features_col = make_text_udf(featurize, "array<struct<cue: long, value: float>>")(
        "text"
    ).alias("found")
    examples = (
        sample.select("label", "ticket", features_col)
        .orderBy("label", "ticket")
        .toArrow()
    )
    offsets = lengths_to_offsets(pc.list_value_length(examples["found"]).to_numpy())
    rows = SparseRows(
        offsets,
        *(field.to_numpy() for field in pc.list_flatten(examples["found"]).flatten()),
    )
    return ToxicityModel(
        feature_ids,
        *minimize_pu_risk(
            rows, examples["label"].to_numpy() == 1, prior, len(feature_ids)
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 (higher is more toxic). Null and empty texts are scored on the bias alone."""
    scored = docs.select(
        struct("*").alias("input"),
        make_text_udf(model.score, "double")(text()).alias("score"),
    )
    return unpack_input(scored, score=col("score"))


def minimize_pu_risk(
    rows: SparseRows, is_positive: np.ndarray, prior: float, n_features: int
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by minimizing the non-negative PU risk under the sigmoid loss.

    The loss is bounded, so a slightly overestimated prior cannot be offset by ever larger margins.
    """
    pos_weights = is_positive * prior / max(is_positive.sum(), 1)
    neg_weights = ~is_positive / max((~is_positive).sum(), 1) - pos_weights

    parameters = np.append(np.ones(n_features), _log_odds(prior))
    mean_square = np.zeros(n_features + 1)
    for step in range(1, _TRAINING_STEPS + 1):
        scores = _predict_scores(rows, parameters[:-1], parameters[-1])
        is_overfitting = neg_weights @ scores < 0
        logit_gradient = (
            (-neg_weights if is_overfitting else neg_weights - pos_weights)
            * scores
            * (1 - scores)
        )
        weight_gradient = np.bincount(
            rows.features, rows.spread(logit_gradient) * rows.values, n_features
        )
        gradient = np.append(
            weight_gradient + _REGULARIZATION * parameters[:-1], logit_gradient.sum()
        )

        mean_square += (gradient**2 - mean_square) / min(step, 50)
        parameters -= (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * gradient
            / (np.sqrt(mean_square) + 1e-12)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _select_features(
    toxic: DataFrame, unlabelled: DataFrame, size_ratio: float, prior: float
) -> np.ndarray:
    """Select features (at most ``2 ** FEATURE_BITS``) that are far more frequent in toxic than in unlabelled text.

    A feature exclusive to toxic text has a lift of ``1 / prior``. Requiring the square root of that lift excludes
    common words, whose small frequency differences become statistically significant in a large corpus.
    """
    toxic_counts = document_frequencies(toxic, _extract_features).toDF(
        "feature", "seen"
    )
    selected = (
        toxic_counts.join(
            document_frequencies(unlabelled, _extract_features), "feature", "left"
        )
        .withColumn("expected", (zeroifnull("documents") + 1) * size_ratio)
        .filter(col("seen") * prior**0.5 > col("expected"))
        .filter(
            f"seen * ln(seen / expected) - seen + expected >= {_SIGNIFICANCE_THRESHOLD}"
        )
    )
    return np.sort(selected.select("feature").toArrow()["feature"].to_numpy())


def _extract_selected_features(feature_ids: np.ndarray, texts: pa.Array) -> SparseRows:
    """Return ``1 + log(count)`` for the selected features in each text, indexed by position in ``feature_ids``."""
    rows = _extract_features(texts)
    feature_idx = np.searchsorted(feature_ids, rows.features)
    matched = np.flatnonzero(np.append(feature_ids, -1)[feature_idx] == rows.features)
    return SparseRows(
        np.searchsorted(matched, rows.offsets),
        feature_idx[matched],
        1 + np.log(rows.values[matched]),
    )


def _extract_features(texts: pa.Array) -> SparseRows:
    return count_features_in_chunks(_count_words_and_stems, texts)


def _count_words_and_stems(texts: pa.Array) -> SparseRows:
    """Count hashed lowercase words and stems, treating ASCII punctuation as whitespace."""
    data, offsets = to_bytes_and_offsets(pc.utf8_lower(texts))
    byte_map = np.array(
        [byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)],
        np.uint8,
    )
    words = split_words(binary_array(byte_map.take(data), offsets))
    text_idx = offsets_to_segment_ids(words.offsets)
    # Invert the hash to distinguish a whole word from a stem with the same letters.
    occurrences = [(text_idx, ~words.hashes())]
    for size in STEM_BYTES:
        word_idx = np.flatnonzero(words.lengths >= size)
        occurrences.append(
            (
                text_idx[word_idx],
                hash_spans(
                    words.data, words.starts[word_idx], np.full(len(word_idx), size)
                ),
            )
        )
    return count_features(occurrences, len(texts), FEATURE_BITS)


def _predict_scores(rows: SparseRows, weights: np.ndarray, bias: float) -> np.ndarray:
    return (1 + np.tanh((rows.times(weights[:, None])[:, 0] + bias) / 2)) / 2


def _log_odds(probability: float) -> float:
    return float(np.log((probability + 1e-9) / (1 - probability + 1e-9)))
