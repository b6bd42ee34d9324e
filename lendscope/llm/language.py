"""Language identification: sparse logistic regression on TF-IDF character n-grams, with calibrated scores."""

import unicodedata
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, transform

from lendscope.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    struct_array,
)
from lendscope.llm.documents import (
    text,
    make_text_udf,
    unpack_input,
    with_struct_fields,
)
from lendscope.llm.features import (
    SparseRows,
    count_features,
    count_features_in_chunks,
    document_frequencies,
    sample_by_label,
)
from lendscope.llm.ftrl import FtrlTrainer, softmax

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 3000
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 17
# The weights are sent to every task and take 0.5 MB per language.
MAX_LANGUAGES = 256

# One in this many examples is held out from training for score calibration.
_CALIBRATION_STRIDE = 5
_TEMPERATURE_GRID = np.geomspace(1 / 16, 16, 81)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier: labels, per-n-gram IDF (``rarity``) and weights, and softmax temperature."""

    languages: tuple[str, ...]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the temperature-scaled logits for each text and language."""
        return _tf_idf(self.rarity, texts).times(self.weights) / self.temperature

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred`` and ``score`` for each text."""
        label_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            probs = softmax(self.logits(texts))
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            label_idx = np.where(has_letter, probs.argmax(axis=1), label_idx)
            score = probs.max(axis=1) * has_letter
        return struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(label_idx),
            score=score,
        )


def fit_language_model(
    labeled_df: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    trainer: FtrlTrainer = FtrlTrainer(),
) -> LanguageModel:
    """Fit a language classifier on the rows with a non-null ``lang``.

    Document frequencies use all labeled rows. The weights and the temperature are fitted on disjoint splits of a
    sample of at most ``examples_per_language`` distinct texts per language. Raises ``ValueError`` if there are
    more than :data:`MAX_LANGUAGES` distinct labels.
    """
    examples_df = labeled_df.filter("lang IS NOT NULL").select(
        col("lang").cast("string").alias("label"), text()
    )
    label_counts = dict(examples_df.groupBy("label").count().take(MAX_LANGUAGES + 1))
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values"
        )
    languages = tuple(sorted(label_counts))
    idf = np.full(2**FEATURE_BITS, 1 + np.log1p(sum(label_counts.values())), np.float32)
    if not languages:
        return LanguageModel(languages, idf, np.zeros((len(idf), 0)))
    frequencies = document_frequencies(examples_df, _count_ngrams_chunked).toArrow()
    idf[frequencies["feature"].to_numpy()] -= np.log1p(
        frequencies["documents"].to_numpy()
    )

    one_hot_target = transform(
        lit(list(languages)), lambda language: (language == col("label")).cast("float")
    )
    sample_df = sample_by_label(examples_df, examples_per_language).withColumn(
        "target", one_hot_target
    )
    # Languages with very few examples need all of them for training, so they get no holdout.
    holdout_languages = [
        language
        for language, count in label_counts.items()
        if count >= 2 * _CALIBRATION_STRIDE
    ]
    is_holdout = col("label").isin(holdout_languages) & (
        pmod("ticket", lit(_CALIBRATION_STRIDE)) == 0
    )
    weights = trainer.fit(
        sample_df.filter(~is_holdout), partial(_tf_idf, idf), len(idf), len(languages)
    )
    return _calibrate_model(
        LanguageModel(languages, idf, weights), sample_df.filter(is_holdout)
    )


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and its probability ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the first language in code point order.
    """
    return with_struct_fields(docs_df, _predict_language(model))


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the unchanged rows whose language is identified with a score of at least ``min_score``.

    A model with no languages cannot score texts, so it only drops those without letters.
    """
    if not model.languages:
        return docs_df.filter(text().rlike(r"\p{L}"))
    scored_df = docs_df.select(
        struct("*").alias("input"), _predict_language(model)["score"].alias("score")
    )
    return unpack_input(
        scored_df.filter((col("score") > 0) & (col("score") >= min_score))
    )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search for the softmax temperature that minimizes cross-entropy.

    Targets are smoothed with one uniform pseudo-example to avoid overconfidence when the sample has no errors.
    """
    n_examples, n_classes = targets.shape
    smoothed = (targets * n_examples + 1 / n_classes) / (n_examples + 1)

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - (smoothed * scaled).sum(axis=1)
        ).sum()

    return float(min(_TEMPERATURE_GRID, key=loss)) if n_examples else 1.0


def _calibrate_model(model: LanguageModel, holdout_df: DataFrame) -> LanguageModel:
    n_classes = len(model.languages)
    logits_udf = make_text_udf(
        lambda texts: list_array(
            model.logits(texts).ravel(), np.arange(len(texts) + 1) * n_classes
        ),
        "array<float>",
    )
    table = holdout_df.select(logits_udf("text"), "target").toArrow()
    matrices = (
        pc.list_flatten(column).to_numpy().reshape(-1, n_classes)
        for column in table.columns
    )
    return replace(model, temperature=fit_temperature(*matrices))


def _predict_language(model: LanguageModel) -> Column:
    return make_text_udf(model.predict, "lang_pred string, score double")(text())


def _tf_idf(rarity: np.ndarray, texts: pa.Array) -> SparseRows:
    counts = _count_ngrams_chunked(texts)
    return counts.with_unit_length(
        (1 + np.log(counts.values)) * rarity[counts.features]
    )


def _count_ngrams_chunked(texts: pa.Array) -> SparseRows:
    return count_features_in_chunks(_count_ngrams, texts)


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count hashed character n-grams per text, after lowercasing and replacing non-letters with spaces."""
    padded_texts = [
        f" {doc_text}{' ' * (MAX_NGRAM_LENGTH - 1)}" for doc_text in texts.to_pylist()
    ]
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), "<u4")
    char_map = np.bincount(code_points).astype(np.uint32)
    for code in np.flatnonzero(char_map).tolist():
        char_map[code] = ord(
            chr(code).lower()[0] if unicodedata.category(chr(code))[0] in "LM" else " "
        )
    normalized_chars = char_map.take(code_points)

    offsets = lengths_to_offsets(np.array([len(doc_text) for doc_text in padded_texts]))
    row_ids = offsets_to_segment_ids(offsets).astype(np.uint32)
    # N-grams that start in trailing padding could cross into the next text, so drop them via the sentinel row index.
    row_ids[offsets[1:, None] - np.arange(1, MAX_NGRAM_LENGTH)] = len(padded_texts)
    hashes = np.zeros(len(normalized_chars) + 1, np.uint32)
    occurrences = []
    for char_offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + normalized_chars[char_offset:]) * _HASH_MULTIPLIER
        occurrences.append((row_ids[: len(hashes)], hashes))
    return count_features(occurrences, len(padded_texts), FEATURE_BITS)
