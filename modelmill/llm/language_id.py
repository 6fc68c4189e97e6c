"""Identify languages with error-correcting output codes.

Each language has a codeword of +1 and -1. Each bit has its own binary classifier on byte n-grams,
which separates the languages with +1 at that bit from the rest. A text is assigned the language whose
codeword has the lowest loss against the classifiers' margins, so a few misclassified bits are tolerated.
A bit's loss is weighted by its reliability for that language (Escalera, Pujol and Radeva, 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    avg,
    col,
    count_distinct,
    lit,
    log,
    make_valid_utf8,
    pmod,
    struct,
    when,
    xxhash64,
)

from modelmill.errors import collect_bounded, require_positive
from modelmill.llm import ragged
from modelmill.scratch import ScratchSpace

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
BYTE_NGRAM_SIZES = (2, 3, 4)
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
# Knuth's multiplier for hashing 32-bit numbers.
HASH_MULTIPLIER = np.uint32(2654435761)
# ASCII digits, punctuation and control characters carry little language signal, so map them to spaces.
NON_LETTER_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
EXHAUSTIVE_CODE_LANGUAGES = 6
RANDOM_CODE_TRIALS = 64
# Margins are scaled to 1 for a typical text; this factor maps that to a logistic loss near 0.
LOSS_STEEPNESS = 4.0
PREDICTION_SCHEMA = "language string, score double, ambiguous boolean, runner_up string"


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a code matrix with one well-separated row of +1 and -1 per language.

    For a few languages, use the exhaustive code of all binary splits. Otherwise, use the best of several random balanced codes.
    """
    if num_languages <= EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return 2 * ((splits >> np.arange(num_languages)[:, None]) & 1) - 1
    balanced_code = np.tile(
        np.resize([1, -1], num_languages)[:, None],
        math.ceil(10 * math.log2(num_languages)),
    )
    codes = (
        np.random.default_rng(trial).permuted(balanced_code, axis=0)
        for trial in range(RANDOM_CODE_TRIALS)
    )
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def _extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams and their bounds. A repeated line counts only once."""
    lowercased = pc.fill_null(pc.utf8_lower(texts.cast(pa.string())), "")
    content, bounds = ragged.from_bytes(
        pc.binary_join_element_wise(" ", lowercased, "   ", "")
    )
    letters = content.tobytes().translate(NON_LETTER_TO_SPACE) + b"   "
    byte_windows = np.ndarray(len(content), "<u4", letters, strides=(1,)).copy()
    # Windows starting in the padding would cross into the next text, so replace them with the text's first n-gram.
    byte_windows[bounds[1:, None] - [1, 2, 3]] = byte_windows[bounds[:-1], None]
    row_prefixes = np.arange(len(bounds), dtype=np.uint32) << FEATURE_BITS
    masks = np.array([(1 << 8 * length) - 1 for length in BYTE_NGRAM_SIZES], np.uint32)
    keys = ((byte_windows & masks[:, None]) * HASH_MULTIPLIER) >> (32 - FEATURE_BITS)
    keys |= np.repeat(row_prefixes[:-1], np.diff(bounds))
    keys = np.sort(keys, axis=None)
    keys = keys[np.flatnonzero(ragged.mark_run_starts(keys))]
    return (keys & (NUM_FEATURES - 1)).astype(np.intp), np.searchsorted(
        keys, row_prefixes
    )


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Compute the mean n-gram weight for each text and bit."""
    features, bounds = _extract_ngram_features(texts)
    sums = [
        np.add.reduceat(bit_weights.take(features), bounds[:-1], dtype=np.float64)
        for bit_weights in weights
    ]
    return np.reshape(sums, (len(weights), len(texts))).T / np.diff(bounds)[:, None]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model. `codes` and `reliability` have shape (languages, bits); `weights` has shape (bits, features)."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray, min_score: float) -> pa.StructArray:
        """Decode each row of margins to the nearest codeword's language, with a score relative to the runner-up."""
        positive_loss, negative_loss = (
            np.logaddexp(0, sign * LOSS_STEEPNESS * margins) for sign in (-1, 1)
        )
        losses = (
            positive_loss @ (self.reliability * (self.codes > 0)).T
            + negative_loss @ (self.reliability * (self.codes < 0)).T
        )
        # Pad with two maximum-loss sentinels so that models with zero or one language need no special case.
        names = pa.array([*self.languages, None, None], pa.string())
        losses = np.pad(losses, [(0, 0), (0, 2)], constant_values=np.finfo(float).max)
        top_two = np.argsort(losses, axis=1, kind="stable")[:, :2]
        best_loss, second_loss = np.take_along_axis(losses, top_two, axis=1).T
        score = (second_loss - best_loss) / np.maximum(
            second_loss, np.finfo(float).tiny
        )
        language = pc.fill_null(names.take(top_two[:, 0]), UNDETERMINED)
        fields = [language, score, score < min_score, names.take(top_two[:, 1])]
        return pa.StructArray.from_arrays(
            fields, ["language", "score", "ambiguous", "runner_up"]
        )

    def identify(self, text: Column, min_score: float = 0.1) -> Column:
        """Predict the language of a whole text as a struct of `language`, `score`, `ambiguous` and `runner_up`.

        The score, from 0 to 1, is the relative gap between the best and second-best loss. Texts scoring
        below `min_score` are ambiguous, as are evenly mixed texts and unknown scripts. Ties are broken
        by language name. A text that is null or has no letters is `und`, with score 0, and
        so is every text if the model has no languages.
        """

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for offset, length in ragged.iter_text_slices(
                    texts, ragged.SLICE_BYTES // 4
                ):
                    yield self.decode(
                        _compute_margins(texts.slice(offset, length), self.weights),
                        min_score,
                    )

        prediction = arrow_udf(predict, PREDICTION_SCHEMA)(make_valid_utf8(text))
        undetermined = struct(lit(UNDETERMINED), lit(0.0), lit(True), lit(None)).cast(
            f"struct<{PREDICTION_SCHEMA}>"
        )
        return when(text.rlike(LETTER_PATTERN), prediction).otherwise(undetermined)

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.1, *, text_column: str = "text"
    ) -> DataFrame:
        """Filter out rows whose language is ambiguous. A model with no languages drops only texts without letters."""
        text = col(text_column)
        return docs.filter(
            ~self.identify(text, min_score)["ambiguous"]
            if self.languages
            else text.rlike(LETTER_PATTERN)
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ragged.rebatch_by_text_size(batches, 4 * ragged.SLICE_BYTES):
        features, bounds = _extract_ngram_features(batch["text"])
        labels = np.repeat(batch["label"].to_numpy(), np.diff(bounds))
        pair_keys, counts = np.unique(
            labels * NUM_FEATURES + features, return_counts=True
        )
        yield pa.record_batch(
            {
                "label": pair_keys // NUM_FEATURES,
                "feature": pair_keys % NUM_FEATURES,
                "texts": counts,
            }
        )


def _compute_log_ratios(
    examples: DataFrame, codes: np.ndarray, scratch: ScratchSpace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed features and each bit's naive Bayes weights for them. Languages are weighted equally."""
    counts = scratch.store(
        examples.mapInArrow(_count_features, "label long, feature long, texts long")
    )
    totals = [
        total for _, total in sorted(counts.groupBy("label").sum("texts").collect())
    ]
    frequencies = counts.withColumn("share", col("texts") / lit(totals)[col("label")])
    label_groups = [
        np.flatnonzero(bit == sign).tolist() for sign in (1, -1) for bit in codes.T
    ]
    means = [
        F.sum(when(col("label").isin(labels), col("share")).otherwise(0.0))
        / len(labels)
        for labels in label_groups
    ]
    log_probs = [log(mean + 1 / NUM_FEATURES) for mean in means]
    log_ratios = array(
        *[
            (positive - negative).cast("float")
            for positive, negative in zip(log_probs, log_probs[len(log_probs) // 2 :])
        ]
    )
    table = frequencies.groupBy("feature").agg(log_ratios.alias("ratios")).toArrow()
    return (
        table["feature"].to_numpy(),
        ragged.from_list_array(table["ratios"])[0].reshape(len(table), -1).T,
    )


def _fit_bit_classifiers(
    examples: DataFrame, codes: np.ndarray, scratch: ScratchSpace
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one classifier per bit, and return the weights and each bit's reliability per language."""
    seen_features, log_ratios = _compute_log_ratios(examples, codes, scratch)
    weights = np.zeros((codes.shape[1], NUM_FEATURES), np.float32)
    weights[:, seen_features] = log_ratios

    def compute_batch_margins(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in ragged.rebatch_by_text_size(batches):
            margins = _compute_margins(batch["text"], weights)
            rows, bits = np.indices(margins.shape).reshape(2, -1)
            yield pa.record_batch(
                {
                    "label": batch["label"].take(rows),
                    "bit": bits,
                    "margin": margins.ravel(),
                }
            )

    grouped_margins = scratch.store(
        examples.mapInArrow(
            compute_batch_margins, "label long, bit long, margin double"
        )
    ).groupBy("label", "bit")

    def average_by_label_and_bit(value: Column) -> np.ndarray:
        return np.reshape(
            [mean for *_, mean in sorted(grouped_margins.agg(avg(value)).collect())],
            codes.shape,
        )

    # Place each classifier's decision boundary midway between the nearest positive and negative languages.
    mean_margins = average_by_label_and_bit(col("margin"))
    positive = np.ma.array(mean_margins, mask=codes < 0)
    negative = np.ma.array(mean_margins, mask=codes > 0)
    boundary = (positive.min(axis=0).data + negative.max(axis=0).data) / 2
    scale = np.maximum(
        (positive.mean(axis=0).data - negative.mean(axis=0).data) / 2,
        np.finfo(np.float32).eps,
    )
    positive_rate = average_by_label_and_bit(
        (col("margin") > lit(boundary.tolist())[col("bit")]).cast("double")
    )
    accuracy = (
        np.where(codes > 0, positive_rate, 1 - positive_rate) + np.finfo(np.float32).eps
    )
    calibrated_weights = np.zeros_like(weights)
    calibrated_weights[:, seen_features] = (log_ratios - boundary[:, None]) / scale[
        :, None
    ]
    return calibrated_weights, accuracy / accuracy.sum(axis=1, keepdims=True)


def fit_language_identifier(
    docs: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "lang",
    examples_per_language: int = 4000,
    max_languages: int = 1000,
) -> LanguageIdentifier:
    """Fit a language identifier on labelled texts.

    A language with more than `examples_per_language` texts is downsampled to about that many, using
    a hash of the text. More than `max_languages` labels raise an error, since the model grows with them.
    Rows with a null label or no letters are ignored, and texts are deduplicated.
    """
    require_positive(examples_per_language=examples_per_language)
    labelled = docs.select(
        col(text_column).alias("text"),
        col(label_column).cast("string").alias("language"),
    )
    labelled = labelled.filter(
        col("language").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    text_hash = xxhash64("text")
    language_stats = labelled.groupBy("language").agg(
        count_distinct(text_hash).alias("size"), F.min(text_hash).alias("lowest")
    )
    stats_rows = sorted(collect_bounded(language_stats, max_languages, "languages"))
    languages = [row.language for row in stats_rows]
    codes = build_codewords(len(stats_rows))
    if len(languages) < 2:
        return LanguageIdentifier(
            languages,
            codes,
            np.zeros((0, NUM_FEATURES), np.float32),
            np.zeros(codes.shape),
        )
    label_encoded = labelled.select(
        "text", (array_position(lit(languages), col("language")) - 1).alias("label")
    )
    num_texts, min_hash = (
        lit([row[name] for row in stats_rows])[col("label")]
        for name in ("size", "lowest")
    )
    # Always include the text with the minimum hash, so that every language has at least one example.
    is_sampled = (pmod(text_hash, num_texts) < examples_per_language) | (
        text_hash == min_hash
    )
    sampled = label_encoded.filter(is_sampled).withColumn(
        "text", make_valid_utf8("text")
    )
    with ScratchSpace(docs.sparkSession, "language-id") as scratch:
        examples = scratch.store(sampled.distinct())
        return LanguageIdentifier(
            languages, codes, *_fit_bit_classifiers(examples, codes, scratch)
        )
