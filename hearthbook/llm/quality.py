"""Text quality filtering with heuristic base rules and a calibrated classifier on hashed word and character n-grams."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.characters import (
    CodePointBatch,
    first_occurrence_mask,
    hash_spans,
    hash_windows,
    factorize_per_text,
)
from hearthbook.llm.corpus import sample_labelled_documents, with_struct_fields
from hearthbook.llm.workers import (
    from_binary,
    offsets,
    decode_strings,
    make_text_udf,
    to_binary,
    to_utf8,
)
from hearthbook.sources.scratch import materialize

MAX_LABELLED_ROWS = 5_000
MAX_LABELLED_BYTES = 16 << 20

BUCKET_BITS = 18
WORD_GRAMS = (1, 2)
CHARACTER_GRAMS = (2, 3)

_SYMBOLS = [*map(ord, "#*$%&|<>")]
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"
_NUM_FOLDS = 4
_NUM_EPOCHS = 3
_LEARNING_RATE = 4.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the two base rules (word count and repetition) and the classifier's quality probability."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on relative frequencies of hashed n-grams, with calibration applied to the weights."""

    weights: np.ndarray
    bias: float

    @classmethod
    def undecided(cls) -> "QualityModel":
        """Return a fallback model that accepts every document."""
        return cls(np.zeros(1 << BUCKET_BITS, np.float32), np.inf)


def score_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and classify each document's full text.

    Words are delimited by ASCII whitespace. The following columns are added or replaced:

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in those words.
    - ``n_symbols``: number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a window that occurs more than once in the text.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``quality_probability``: predicted probability that the text is high quality.
    - ``kept``: whether the text passes the base rules and its probability is at least ``min_probability``.

    Null and empty texts have no words and fail the base rules. The result depends only on ``text``, so duplicate
    rows get the same scores. Empty input produces empty output.
    """

    def score_batch(encoded: pa.Array) -> Sequence[np.ndarray]:
        texts = _TokenizedTexts(decode_strings(encoded))
        logits = np.full(len(encoded), model.bias)
        for buckets, bounds in texts.gram_families():
            has_ngrams = np.diff(bounds) > 0
            logits[has_ngrams] += (
                np.add.reduceat(model.weights.take(buckets), bounds[:-1][has_ngrams])
                / np.diff(bounds)[has_ngrams]
            )
        *metrics, base_failed = texts.measures(rules)
        probabilities = _sigmoid(logits)
        return (
            *metrics,
            base_failed,
            probabilities,
            ~base_failed & (probabilities >= rules.min_probability),
        )

    score_udf = make_text_udf(
        docs.sparkSession,
        score_batch,
        f"{_METRICS_SCHEMA}, quality_probability double, kept boolean",
    )
    return with_struct_fields(docs, score_udf(to_utf8()))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, with their original columns."""
    return (
        score_quality(docs.select(F.struct("*").alias("row"), "text"), model, rules)
        .filter("kept")
        .select("row.*")
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rules: QualityRules = QualityRules(),
    max_rows: int = MAX_LABELLED_ROWS,
    max_bytes: int = MAX_LABELLED_BYTES,
) -> QualityModel:
    """Train the classifier on full texts with a ``quality`` label, using at most ``max_rows`` ids and ``max_bytes``.

    Only texts that pass the base rules are used, since the classifier affects the outcome only for those. Null
    labels are ignored. If there are too few examples to generalize, the returned model accepts every text, so
    only the base rules apply.
    """

    def extract_features(encoded: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        texts = _TokenizedTexts(decode_strings(encoded))
        return texts.measures(rules)[-1], *texts.sparse_rows()

    sample = materialize(
        sample_labelled_documents(docs, labels, "quality", max_rows).withColumn(
            "text", to_utf8()
        ),
        "labelled",
    )
    sizes = (
        sample.groupBy("draw")
        .agg(F.sum(F.octet_length("text")).alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    over_limit = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_bytes
    ]
    if len(over_limit):
        sample = sample.filter(F.col("draw") < int(over_limit[0]))
    features_udf = make_text_udf(
        docs.sparkSession,
        extract_features,
        "base_failed boolean, buckets binary, shares binary",
    )
    examples = (
        with_struct_fields(sample, features_udf("text"))
        .filter(~F.col("base_failed"))
        .drop("text")
        .toArrow()
    )

    features = []
    for batch in examples.to_batches():
        buckets, bounds = from_binary(batch["buckets"], np.int32)
        frequencies, _ = from_binary(batch["shares"], np.float32)
        features += (
            zip(np.split(buckets, bounds[1:-1]), np.split(frequencies, bounds[1:-1]))
            if len(batch)
            else []
        )
    order = np.argsort(examples["draw"].to_numpy())
    targets = examples["label"].to_numpy()[order]
    if len(set(targets.tolist())) < 2:
        return QualityModel.undecided()
    return _fit_classifier([features[i] for i in order], targets)


def _fit_classifier(
    features: Sequence[tuple[np.ndarray, np.ndarray]], targets: np.ndarray
) -> QualityModel:
    """Train one AdaGrad model per cross-validation fold, then calibrate their average on out-of-fold predictions."""
    weights = np.zeros((1 << BUCKET_BITS, _NUM_FOLDS))
    grad_squares = np.full((1 << BUCKET_BITS, _NUM_FOLDS), 1e-4)
    biases = np.zeros(_NUM_FOLDS)
    bias_grad_squares = np.ones(_NUM_FOLDS)
    folds = np.empty(len(features), np.int64)
    folds[np.argsort(targets, kind="stable")] = np.arange(len(features)) % _NUM_FOLDS
    for _ in range(_NUM_EPOCHS):
        for (buckets, frequencies), target, fold in zip(features, targets, folds):
            active_weights = weights.take(buckets, axis=0)
            errors = _sigmoid(frequencies @ active_weights + biases) - target
            errors[fold] = 0
            if np.abs(errors).max() > 1e-2:
                gradients = np.outer(frequencies, errors)
                grad_squares[buckets] = active_squares = (
                    grad_squares.take(buckets, axis=0) + gradients**2
                )
                weights[buckets] = (
                    active_weights
                    - _LEARNING_RATE * gradients / np.sqrt(active_squares)
                )
                bias_grad_squares += errors**2
                biases -= errors / np.sqrt(bias_grad_squares)
    logits = np.array(
        [
            frequencies @ weights[buckets, fold]
            for (buckets, frequencies), fold in zip(features, folds)
        ]
    )
    slope, intercept = _fit_platt_scaling(logits + biases[folds], targets)
    if slope <= 0:
        return QualityModel.undecided()
    return QualityModel(
        (slope * weights.mean(axis=1)).astype(np.float32),
        float(slope * biases.mean() + intercept),
    )


def _fit_platt_scaling(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept for Platt scaling (Platt, 1999) using a damped Newton method."""
    n_positive = targets.sum()
    smoothed_targets = np.where(
        targets == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(targets) - n_positive + 2),
    )
    design = np.column_stack([logits, np.ones(len(logits))])

    def log_loss(params: np.ndarray) -> float:
        return (
            np.logaddexp(0, design @ params) - smoothed_targets * (design @ params)
        ).sum()

    params = np.zeros(2)
    for _ in range(30):
        probabilities = _sigmoid(design @ params)
        hessian = (
            design.T * probabilities * (1 - probabilities)
        ) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (probabilities - smoothed_targets))
        params = min(
            (params - step / 2**halvings for halvings in range(8)), key=log_loss
        )
    return params


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class _TokenizedTexts:
    """A batch of texts tokenized into words."""

    def __init__(self, texts: Sequence[str]):
        self._characters = CodePointBatch(texts)
        self._words = self._characters.runs(self._characters.visible())
        self._hashes = hash_spans(
            self._characters.codes, self._words.starts, self._words.ends
        )

    def measures(self, rules: QualityRules) -> tuple[np.ndarray, ...]:
        characters, words = self._characters, self._words
        n_words = characters.per_text(words.owners)
        n_repeat_words = self._repeated_words(rules.repeat_window)
        symbol_positions = np.flatnonzero(
            np.isin(characters.codes, _SYMBOLS, kind="sort")
        )
        return (
            n_words,
            characters.per_text(words.owners, words.ends - words.starts).astype(
                np.int64
            ),
            np.diff(np.searchsorted(symbol_positions, characters.bounds)),
            self._duplicate_lines(),
            n_repeat_words,
            (n_words < rules.min_words)
            | (100 * n_repeat_words > rules.max_repeat_percent * n_words),
        )

    def gram_families(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the hash bucket of every n-gram and the per-text offsets, for each n-gram type and size."""
        characters, feature_groups = self._characters, []
        for size in WORD_GRAMS:
            hashes, starts = hash_windows(self._hashes, self._words.owners, size)
            buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
            feature_groups.append(
                (buckets, offsets(characters.per_text(self._words.owners[starts])))
            )
        # Each text is surrounded by newlines, so n-grams of up to three characters never cross into another text.
        padded = np.pad(characters.codes, 1, constant_values=ord("\n"))
        n_chars = len(characters.codes)
        hashes = np.zeros(n_chars, np.uint32)
        for size in range(1, max(CHARACTER_GRAMS) + 1):
            hashes ^= padded[size - 1 : size - 1 + n_chars]
            hashes *= np.uint32(0x9E3779B1)
            if size in CHARACTER_GRAMS:
                buckets = hashes >> np.uint32(32 - BUCKET_BITS)
                buckets[characters.bounds[1:] - 1] = 0
                feature_groups.append((buckets, characters.bounds))
        return feature_groups

    def sparse_rows(self) -> tuple[pa.Array, pa.Array]:
        """Return each text's sparse feature vector: buckets and relative frequencies summed over all n-gram groups."""
        keys, frequencies = [], []
        for buckets, bounds in self.gram_families():
            text_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            keys.append(text_ids << BUCKET_BITS | buckets)
            frequencies.append(1 / np.diff(bounds)[text_ids])
        unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        text_ids, buckets = np.divmod(unique_keys, 1 << BUCKET_BITS)
        bounds = offsets(self._characters.per_text(text_ids))
        sums = np.bincount(inverse, np.concatenate(frequencies))
        return to_binary(buckets.astype(np.int32), bounds), to_binary(
            sums.astype(np.float32), bounds
        )

    def _repeated_words(self, window_size: int) -> np.ndarray:
        text_ids = self._words.owners
        hashes, starts = hash_windows(self._hashes, text_ids, window_size)
        window_ids = factorize_per_text(hashes, text_ids[starts])
        is_repeated = np.zeros(len(text_ids), bool)
        is_repeated[
            starts[np.bincount(window_ids)[window_ids] > 1][:, None]
            + np.arange(window_size)
        ] = True
        return self._characters.per_text(text_ids[is_repeated])

    def _duplicate_lines(self) -> np.ndarray:
        characters = self._characters
        lines = characters.runs(characters.codes != ord("\n"))
        has_words = np.searchsorted(self._words.starts, lines.ends) > np.searchsorted(
            self._words.starts, lines.starts
        )
        line_ids = factorize_per_text(
            hash_spans(characters.codes, lines.starts, lines.ends), lines.owners
        )
        return characters.per_text(
            lines.owners[has_words & ~first_occurrence_mask(line_ids)]
        )
