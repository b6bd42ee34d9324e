"""A weakly supervised quality classifier that needs no labelled data.

Heuristic labelling functions vote on every document. Expectation-maximisation (Dawid and Skene, 1979) estimates
their accuracies from their agreement, which turns a document's votes into a probability of being good. These soft
labels train a linear classifier on hashed words and word shapes, which also scores texts on which the labelling
functions abstain.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from lendscope.llm.arrays import (
    binary_array,
    hash_combine,
    to_bytes_and_offsets,
    offsets_to_segment_ids,
    splitmix64,
)
from lendscope.llm.documents import text, make_text_udf, unpack_input
from lendscope.llm.features import (
    SparseRows,
    count_features,
    count_features_in_chunks,
    sample_by_label,
)
from lendscope.llm.ftrl import FtrlTrainer, softmax
from lendscope.llm.quality_heuristics import (
    BAD,
    GOOD,
    LABELLING_FUNCTIONS,
    previous_word_values,
    compute_votes,
    word_shapes,
)
from lendscope.llm.words import split_words
from lendscope.sources.scratch import materialize

MAX_EXAMPLES = 12_000
FEATURE_BITS = 18

_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each labelling function's per-class accuracy when it votes."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        log_odds = (
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD)
            @ np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
            + (votes == BAD)
            @ np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        )
        return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class QualityModel:
    """The label model and the classifier's feature weights for the bad and good classes, in that order."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good, or 0 for texts without words."""
        features = _extract_features(texts)
        return pa.array(
            softmax(features.times(self.weights))[:, 1]
            * (np.diff(features.offsets) > 0)
        )


def fit_quality_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    trainer: FtrlTrainer = FtrlTrainer(),
) -> QualityModel:
    """Fit the label model on all documents, then train the classifier on at most ``max_examples`` of them."""
    n_functions = len(LABELLING_FUNCTIONS)
    votes_udf = make_text_udf(
        lambda texts: binary_array(
            compute_votes(texts).ravel(), np.arange(len(texts) + 1) * n_functions
        ),
        "binary",
    )
    # Safe to collect: there are at most 3 ** n_functions distinct vote patterns, regardless of corpus size.
    vote_counts = (
        docs.select(votes_udf(text()).alias("ballot"))
        .groupBy("ballot")
        .count()
        .toArrow()
        .sort_by("ballot")
    )
    votes = (
        to_bytes_and_offsets(vote_counts["ballot"].combine_chunks())[0]
        .view(np.int8)
        .reshape(-1, n_functions)
    )
    label_model = fit_label_model(votes, vote_counts["count"].to_numpy())

    posterior_udf = make_text_udf(
        lambda texts: pa.array(label_model.posterior(compute_votes(texts))), "double"
    )
    sample = sample_by_label(
        docs.select(lit("any").alias("label"), text()), max_examples
    )
    target = expr("array(1 - good, good) AS target")
    examples = sample.withColumn("good", posterior_udf("text")).select(
        "ticket", "text", target
    )
    return QualityModel(
        label_model,
        trainer.fit(
            materialize(examples, "quality-examples"),
            _extract_features,
            2**FEATURE_BITS,
            2,
        ),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the whole text is good, and a ``keep`` flag for ``score >= threshold``.

    Null texts and texts without words score 0.
    """
    scored = docs.select(
        struct("*").alias("input"),
        make_text_udf(model.score, "double")(text()).alias("score"),
    )
    return unpack_input(scored, score=col("score"), keep=col("score") >= threshold)


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run expectation-maximisation over distinct vote patterns and their counts until the posteriors converge.

    Each type of low-quality text triggers only a few labelling functions, so the initial posterior is halved for
    every ``BAD`` vote. Laplace smoothing (one correct and one incorrect vote) keeps each accuracy away from 0 and 1.
    """
    good_votes = votes == GOOD
    bad_votes = votes == BAD
    posterior = 0.5 ** bad_votes.sum(axis=1)
    while True:
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        model = LabelModel(
            good_share=(good_counts.sum() + 1) / (counts.sum() + 2),
            accuracy_on_good=(good_counts @ good_votes + 1)
            / (good_counts @ (good_votes | bad_votes) + 2),
            accuracy_on_bad=(bad_counts @ bad_votes + 1)
            / (bad_counts @ (good_votes | bad_votes) + 2),
        )
        previous = posterior
        posterior = model.posterior(votes)
        if np.abs(posterior - previous).max(initial=0) < _TOLERANCE:
            return model


def _extract_features(texts: pa.Array) -> SparseRows:
    """Return the square roots of the relative frequencies of words, word shapes and shape bigrams."""
    counts = count_features_in_chunks(_count_words_and_shapes, texts)
    return counts.with_unit_length(np.sqrt(counts.values))


def _count_words_and_shapes(texts: pa.Array) -> SparseRows:
    words = split_words(texts)
    hashes = words.hashes()
    text_ids = offsets_to_segment_ids(words.offsets)
    shapes = splitmix64(word_shapes(words, hashes))
    feature_groups = (
        hashes,
        shapes,
        hash_combine(previous_word_values(shapes, words), shapes),
    )
    return count_features(
        [(text_ids, features) for features in feature_groups], len(texts), FEATURE_BITS
    )
