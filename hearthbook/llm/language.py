"""Language identification using interpolated Kneser-Ney character n-gram models (Chen and Goodman, 1999).

Text is normalized to lowercase letters, with a single separator symbol between words. Symbols are 16 bits wide,
so an n-gram of up to four symbols packs losslessly into a 64-bit integer, with the last symbol in the low bits.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.llm.characters import (
    CodePointBatch,
    lowercase_letter_table,
    splitmix64,
    factorize,
)
from hearthbook.llm.corpus import broadcast_if_small, with_struct_fields
from hearthbook.llm.expressions import let
from hearthbook.llm.workers import (
    map_batches,
    offsets,
    iter_slices,
    decode_strings,
    make_text_udf,
    to_lists,
    to_utf8,
)
from hearthbook.operators.compose import create_report_df, run_concurrently
from hearthbook.operators.lookup import lookup_join
from hearthbook.sources.scratch import materialize

NGRAM_ORDER = 4
MAX_NGRAMS = 2_000_000
UNDETERMINED = "und"

_SYMBOL_BITS = 16
_SLICE_BYTES = 3 << 20
# A term is either an n-gram's discounted probability (is_share) or a context's backoff weight.
_TERM_KEY = ["order", "is_share", "key"]
_CALIBRATION_FOLDS = 10
_TEMPERATURES = [2.0**power for power in range(-4, 6)]
# Below roughly this many symbols, sampling noise affects a text's cross-entropy more than its topic does.
_SHORT_TEXT_LENGTH = 200


@dataclass(frozen=True)
class HashArray:
    """Lookup table keyed by sorted n-gram hashes. The hash is bijective, so there are no collisions."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> "HashArray":
        hashes = splitmix64(ngrams)
        sort_order = np.argsort(hashes)
        return cls(hashes[sort_order], values[sort_order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class NgramLevel:
    """Parameters for one n-gram order: p(ngram) = ``shares``[ngram] + ``backoffs``[context] * p(lower-order ngram)."""

    shares: HashArray
    backoffs: HashArray


@dataclass(frozen=True)
class LanguageModels:
    """Per-language n-gram models, stored lowest order first, and their calibration parameters.

    ``temperature`` scales the posterior. A text is rejected if its length-adjusted relative excess cross-entropy
    over the language's baseline (``usual_bits``) is greater than ``tolerance``.

    If the models are too large to send to executors, ``table`` holds all terms and ``levels`` holds only those
    needed to score the most frequent n-grams.
    """

    languages: Sequence[str]
    levels: Sequence[Sequence[NgramLevel]]
    usual_bits: Sequence[float] = ()
    temperature: float = 1.0
    tolerance: float = math.inf
    table: DataFrame | None = None

    def is_common(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a mask of n-grams in the highest order of ``levels``. Their terms are in memory for all languages."""
        unique_ngrams, inverse = factorize(ngrams)
        hashes = splitmix64(unique_ngrams)
        found = np.zeros(len(unique_ngrams), bool)
        for levels in self.levels:
            found |= levels[-1].shares.get(hashes, 0.0) > 0
        return found[inverse]

    def cross_entropies(self, ngrams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return bits per symbol under ``levels``, with one row per n-gram segment and one column per language."""
        unique_ngrams, inverse = factorize(ngrams)
        probs = np.full((len(self.languages), len(unique_ngrams)), 2.0**-_SYMBOL_BITS)
        for order in range(1, NGRAM_ORDER + 1):
            suffixes = unique_ngrams & _suffix_mask(order)
            keys, key_idx = np.unique(splitmix64(suffixes), return_inverse=True)
            contexts, context_idx = np.unique(
                splitmix64(suffixes >> np.uint64(_SYMBOL_BITS)), return_inverse=True
            )
            for lang_probs, levels in zip(probs, self.levels):
                lang_probs *= levels[order - 1].backoffs.get(contexts, 1.0)[context_idx]
                lang_probs += levels[order - 1].shares.get(keys, 0.0)[key_idx]
        lengths = np.diff(bounds)
        inverse = inverse.astype(np.intp)
        totals = np.zeros((len(lengths), len(self.languages)))
        for lang_idx, bits in enumerate(-np.log2(probs)):
            totals[lengths > 0, lang_idx] = np.add.reduceat(
                bits.take(inverse), bounds[:-1][lengths > 0]
            )
        return totals / np.maximum(lengths, 1)[:, None]


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add or overwrite the ``lang_pred``, ``score`` (calibrated), ``cross_entropy`` and ``rejected`` columns.

    Predicts the language with the lowest cross-entropy over the full text, breaking ties alphabetically.
    ``rejected`` is true when even the best model fits too poorly to be reliable. Null texts, texts without letters,
    and all texts when no languages were trained are labeled ``und`` with score 0 and rejected. The prediction
    depends only on the text, so duplicate rows get the same result. Empty input returns an empty DataFrame.
    """

    def build_prediction(scores: Column) -> Column:
        is_scorable = scores["has_letter"] & F.lit(bool(models.languages))
        language = F.get(
            F.lit(list(models.languages)).cast("array<string>"),
            _best_language_index(scores),
        )
        posterior = F.exp(
            _log_posterior(scores, _best_language_index(scores), models.temperature)
        )
        is_outlier = (
            _excess_cross_entropy(
                scores, _best_language_index(scores), models.usual_bits
            )
            > models.tolerance
        )
        return F.struct(
            F.when(is_scorable, language).otherwise(UNDETERMINED).alias("lang_pred"),
            F.when(is_scorable, posterior).otherwise(0.0).alias("score"),
            F.when(is_scorable, F.array_min(scores["bits"])).alias("cross_entropy"),
            F.when(is_scorable, F.coalesce(is_outlier, F.lit(False)))
            .otherwise(True)
            .alias("rejected"),
        )

    return _with_language_scores(docs, models, build_prediction)


def train_language_models(
    docs: DataFrame, max_grams: int = MAX_NGRAMS, false_rejections: float = 0.005
) -> LanguageModels:
    """Train one n-gram model per language on the full text of every document with a non-null ``lang``.

    No n-grams are pruned. At most ``max_grams`` are sent to executors and rarer ones are joined from a scratch
    table, so the limit affects only performance. For calibration, 10% of the texts are held out and scored by
    models trained on the rest. The tolerance is set so that the held-out rejection rate is at most
    ``false_rejections``.
    """
    is_holdout = (F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0).alias(
        "calibrating"
    )
    labeled_df = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), is_holdout, "text"
    )
    schema = "lang string, calibrating boolean, gram long, n long"
    counts = map_batches(
        labeled_df.withColumn("text", to_utf8()), _count_ngrams, schema
    )
    counts = materialize(
        counts.groupBy("lang", "calibrating", "gram").agg(F.sum("n").alias("n")),
        "gram-counts",
    )
    models, calib_models = run_concurrently(
        docs.sparkSession,
        lambda df: _estimate_models(df, max_grams),
        [counts, counts.filter(~F.col("calibrating"))],
    )
    if not calib_models.languages:
        return models
    calib_models = _calibrate(
        calib_models, labeled_df.filter("calibrating"), false_rejections
    )
    baseline_by_lang = dict(zip(calib_models.languages, calib_models.usual_bits))
    baseline_bits = [
        baseline_by_lang.get(language, max(calib_models.usual_bits))
        for language in models.languages
    ]
    return replace(
        models,
        usual_bits=baseline_bits,
        temperature=calib_models.temperature,
        tolerance=calib_models.tolerance,
    )


def extract_ngrams(code_points: CodePointBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol and the per-text offsets. Texts are left-padded with separators."""
    symbols = _symbol_table().take(code_points.codes)
    keep_mask = symbols > 0
    keep_mask[1:] |= symbols[:-1] > 0
    bounds = code_points.bounds - np.searchsorted(
        np.flatnonzero(~keep_mask), code_points.bounds
    )
    padded = np.append(np.zeros(NGRAM_ORDER - 1, np.uint16), symbols[keep_mask]).astype(
        ">u2"
    )
    ngrams = np.ndarray(bounds[-1], ">u8", padded, strides=padded.strides).astype(
        np.uint64
    )
    for position in range(NGRAM_ORDER - 1):
        indices = bounds[:-1] + position
        ngrams[indices[indices < bounds[1:]]] &= _suffix_mask(position + 1)
    return ngrams, bounds


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for batch in batches:
        rows_by_key: dict[tuple[str, bool], list[int]] = {}
        for row, group_key in enumerate(
            zip(batch["lang"].to_pylist(), batch["calibrating"].to_pylist())
        ):
            rows_by_key.setdefault(group_key, []).append(row)
        for group_key, rows in rows_by_key.items():
            texts = batch["text"].take(rows)
            for chunk in iter_slices(texts, _SLICE_BYTES):
                ngrams, _ = extract_ngrams(CodePointBatch(decode_strings(texts[chunk])))
                unique_ngrams, counts = pc.value_counts(ngrams.view(np.int64)).flatten()
                yield *[
                    pa.repeat(value, len(counts)) for value in group_key
                ], unique_ngrams, counts


def _estimate_models(counts: DataFrame, max_grams: int) -> LanguageModels:
    """Estimate Kneser-Ney models from raw counts at the highest order and continuation counts at lower orders."""
    top_order = counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("n"), F.sum("n").alias("uses")
    )
    top_order = top_order.withColumn("order", F.lit(NGRAM_ORDER))
    suffixes = [
        F.struct(
            F.lit(order).alias("order"),
            F.col("gram").bitwiseAND(int(_suffix_mask(order))).alias("gram"),
            F.shiftright("gram", order * _SYMBOL_BITS)
            .bitwiseAND(int(_suffix_mask(1)))
            .alias("before"),
        )
        for order in range(1, NGRAM_ORDER)
    ]
    lower_orders = counts.select("lang", "n", F.inline(F.array(*suffixes))).groupBy(
        "lang", "order", "gram"
    )
    ngrams = top_order.unionByName(
        lower_orders.agg(
            F.count_distinct("before").alias("n"), F.sum("n").alias("uses")
        )
    )
    # Window partitions are bounded: each context has at most one row per symbol.
    context = F.shiftrightunsigned("gram", _SYMBOL_BITS)
    ngrams = ngrams.withColumn(
        "total", F.sum("n").over(Window.partitionBy("lang", "order", context))
    )
    ngrams = materialize(ngrams, "gram-levels")

    n = F.col("n")
    discount = F.col("discount")
    total = F.col("total")
    count_stats = (
        ngrams.groupBy("lang", "order")
        .agg(F.count_if(n == 1), F.count_if(n == 2), F.count("*"))
        .collect()
    )
    languages = sorted({row.lang for row in count_stats})
    discounts = [
        (
            lang,
            order,
            languages.index(lang),
            min(max(singletons / max(singletons + 2 * doubletons, 1), 0.1), 0.9),
        )
        for lang, order, singletons, doubletons, _ in count_stats
    ]
    discounts = create_report_df(
        counts.sparkSession,
        discounts,
        "lang string, order int, language int, discount double",
    )
    ngrams = ngrams.join(F.broadcast(discounts), ["lang", "order"])
    discounted_prob = ((n - discount) / total).alias("value")
    probs = ngrams.select(
        "language", "order", F.col("gram").alias("key"), discounted_prob, "uses"
    )
    by_context = ngrams.groupBy("language", "order", context.alias("key"))
    backoffs = by_context.agg(
        (F.count("*") * F.max(discount / total)).alias("value"),
        F.sum("uses").alias("uses"),
    )
    terms = probs.withColumn("is_share", F.lit(True)).unionByName(
        backoffs.withColumn("is_share", F.lit(False))
    )
    terms = terms.withColumn("value", F.col("value").cast("float"))
    term_table = None
    if sum(size for *_, size in count_stats) > max_grams:
        terms, term_table = _select_frequent_terms(terms, max_grams)
    local_terms = terms.select("language", *_TERM_KEY, "value").toArrow()

    def build_level(lang_idx: int, order: int) -> NgramLevel:
        rows = local_terms.filter(
            (pc.field("language") == lang_idx) & (pc.field("order") == order)
        )
        tables = rows.filter(pc.field("is_share")), rows.filter(~pc.field("is_share"))
        return NgramLevel(
            *[
                HashArray.of(t["key"].to_numpy().view(np.uint64), t["value"].to_numpy())
                for t in tables
            ]
        )

    levels = [
        [build_level(lang_idx, order) for order in range(1, NGRAM_ORDER + 1)]
        for lang_idx in range(len(languages))
    ]
    return LanguageModels(languages, levels, table=term_table)


def _select_frequent_terms(
    terms: DataFrame, max_grams: int
) -> tuple[DataFrame, DataFrame]:
    """Return the most frequent terms (up to ``max_grams`` n-grams) and a table of all terms' per-language ``values``.

    An n-gram's suffixes and their contexts are at least as frequent as the n-gram, so they are always included.
    """
    values = F.map_from_entries(F.collect_list(F.struct("language", "value"))).alias(
        "values"
    )
    term_table = terms.groupBy(*_TERM_KEY).agg(
        values, F.ceil(F.log2(F.sum("uses"))).alias("magnitude")
    )
    term_table = materialize(term_table, "gram-terms")
    histogram = np.zeros(64, np.int64)
    for magnitude, count in (
        term_table.filter("is_share")
        .groupBy("magnitude")
        .agg(F.sum(F.size("values")))
        .collect()
    ):
        histogram[magnitude] = count
    frequent = term_table.filter(
        F.col("magnitude") >= int((np.cumsum(histogram[::-1]) > max_grams).sum())
    )
    return frequent.select(
        *_TERM_KEY, F.explode("values").alias("language", "value")
    ), term_table.drop("magnitude")


def _calibrate(
    models: LanguageModels, holdout_df: DataFrame, false_rejections: float
) -> LanguageModels:
    """Fit the temperature by log loss and set a conformal threshold on the true language's excess cross-entropy."""
    label = (
        F.array_position(F.lit(list(models.languages)), F.col("lang")).cast("int") - 1
    )
    scored_df = _with_language_scores(
        holdout_df, models, lambda scores: F.struct(scores.alias("fit"))
    )
    scored_df = materialize(
        scored_df.select(label.alias("truth"), "fit"), "language-fits"
    )
    scores, label = F.col("fit"), F.col("truth")
    scored_df = scored_df.filter(scores["has_letter"] & (label >= 0))
    # Rounding keeps the aggregation state of exact percentiles small regardless of the number of texts.
    medians = dict(
        scored_df.groupBy(label)
        .agg(F.median(F.round(scores["bits"][label], 3)))
        .collect()
    )
    baseline_bits = [
        medians.get(i, max(medians.values(), default=_SYMBOL_BITS))
        for i in range(len(models.languages))
    ]
    losses = [
        -F.sum(_log_posterior(scores, label, temperature))
        for temperature in _TEMPERATURES
    ]
    n_samples, *losses = scored_df.agg(F.count("*"), *losses).first()
    # Among temperatures with near-minimal loss, pick the highest to avoid overconfidence.
    temperature = (
        max(t for t, loss in zip(_TEMPERATURES, losses) if loss <= min(losses) + 0.5)
        if n_samples
        else 1.0
    )
    rank = math.ceil((n_samples + 1) * (1 - false_rejections))
    tolerance = math.inf
    if rank <= n_samples:
        excess = (
            F.ceil(_excess_cross_entropy(scores, label, baseline_bits) * 1000) / 1000
        )
        tolerance = scored_df.agg(F.percentile(excess, rank / n_samples)).first()[0]
    return replace(
        models, usual_bits=baseline_bits, temperature=temperature, tolerance=tolerance
    )


def _with_language_scores(
    docs: DataFrame, models: LanguageModels, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Score each text and add the fields of the struct returned by ``build_fields`` as columns.

    ``build_fields`` receives a struct of ``bits`` (cross-entropy under each model), ``length`` and ``has_letter``.
    """
    local_models = replace(models, table=None)
    fits_in_memory = models.table is None

    def score_batch(encoded: pa.Array) -> tuple[pa.Array, np.ndarray, list[bool]]:
        texts = decode_strings(encoded)
        ngrams, bounds = extract_ngrams(CodePointBatch(texts))
        lengths = np.diff(bounds)
        if not fits_in_memory:
            is_common = local_models.is_common(ngrams)
            ngrams = ngrams[is_common]
            bounds = offsets(is_common)[bounds]
        bits = (
            local_models.cross_entropies(ngrams, bounds)
            * (np.diff(bounds) / np.maximum(lengths, 1))[:, None]
        )
        bits = to_lists(
            bits.ravel(), offsets([len(local_models.languages)] * len(texts))
        )
        return bits, lengths, [any(map(str.isalpha, text)) for text in texts]

    schema = "bits array<double>, length long, has_letter boolean"
    local_scores = make_text_udf(docs.sparkSession, score_batch, schema, _SLICE_BYTES)(
        to_utf8()
    )
    if fits_in_memory:
        return with_struct_fields(docs, let(local_scores, build_fields))

    temp_col = f"column_{uuid.uuid4().hex}"
    digest = F.unhex(F.sha2(to_utf8(), 256))
    rare_scores = _score_rare_ngrams(
        docs.select(digest.alias("digest"), to_utf8()), local_models, models.table
    )
    rare_scores = broadcast_if_small(rare_scores).select(F.struct("*").alias(temp_col))

    def add_rare_bits(scores: Column) -> Column:
        bits = F.zip_with(
            scores["bits"],
            F.col(temp_col)["bits"],
            lambda common, rare: common + rare / scores["length"],
        )
        return scores.withField("bits", F.coalesce(bits, scores["bits"]))

    joined = docs.join(rare_scores, digest == F.col(temp_col)["digest"], "left")
    return with_struct_fields(
        joined, let(let(local_scores, add_rare_bits), build_fields)
    ).drop(temp_col)


def _score_rare_ngrams(
    texts: DataFrame, local_models: LanguageModels, term_table: DataFrame
) -> DataFrame:
    """Return the total ``bits`` of each text's rare n-grams under each model, keyed by text ``digest``."""

    def count_rare_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for chunk in iter_slices(batch["text"], _SLICE_BYTES):
                ngrams, bounds = extract_ngrams(
                    CodePointBatch(decode_strings(batch["text"][chunk]))
                )
                indices = np.flatnonzero(~local_models.is_common(ngrams))
                rare = pa.table(
                    {
                        "row": np.searchsorted(bounds, indices, "right") - 1,
                        "gram": ngrams[indices].view(np.int64),
                    }
                )
                rare = rare.group_by(["row", "gram"], use_threads=False).aggregate(
                    [([], "count_all")]
                )
                rows, rare_ngrams, counts = (
                    rare[column].to_numpy() for column in ("row", "gram", "count_all")
                )
                yield batch["digest"][chunk].take(rows), rare_ngrams, counts

    rare_counts = materialize(
        map_batches(
            texts, count_rare_ngrams, "digest binary, gram long, n long"
        ).distinct(),
        "rare-grams",
    )
    ngram_scores = _score_ngrams(
        rare_counts.select("gram").distinct(), term_table, len(local_models.languages)
    )
    totals = F.array(
        *[
            F.sum(F.col("n") * F.col("bits")[lang_idx])
            for lang_idx in range(len(local_models.languages))
        ]
    )
    scored_df = lookup_join(rare_counts, ngram_scores, ["gram"], spread_by="digest")
    return materialize(
        scored_df.groupBy("digest").agg(totals.alias("bits")), "rare-bits"
    )


def _score_ngrams(
    ngrams: DataFrame, term_table: DataFrame, n_languages: int
) -> DataFrame:
    """Return each n-gram's negative log2 probability (``bits``) under each model, computed from the term table."""
    term_keys = []
    for order in range(1, NGRAM_ORDER + 1):
        suffix = F.col("gram").bitwiseAND(int(_suffix_mask(order).view(np.int64)))
        for is_share, key in (
            (False, F.shiftrightunsigned(suffix, _SYMBOL_BITS)),
            (True, suffix),
        ):
            term_keys.append(
                F.struct(
                    *[
                        F.lit(value).alias(name)
                        for value, name in zip((order, is_share, key), _TERM_KEY)
                    ]
                )
            )
    # Every n-gram matches at least the empty context, so the inner join drops none.
    matched = lookup_join(
        ngrams.select("gram", F.inline(F.array(*term_keys))),
        term_table,
        _TERM_KEY,
        spread_by="gram",
    )
    term_idx = 2 * F.col("order") + F.col("is_share").cast("int")
    matched = matched.groupBy("gram").agg(
        F.map_from_entries(F.collect_list(F.struct(term_idx, "values"))).alias("terms")
    )

    def neg_log_prob(lang_idx: Column) -> Column:
        prob = F.lit(2.0**-_SYMBOL_BITS)
        for order in range(1, NGRAM_ORDER + 1):
            backoff, discounted_prob = (
                F.col("terms")[2 * order + is_share][lang_idx] for is_share in (0, 1)
            )
            prob = prob * F.coalesce(backoff, F.lit(1.0)) + F.coalesce(
                discounted_prob, F.lit(0.0)
            )
        return -F.log2(prob)

    lang_indices = F.sequence(F.lit(0), F.lit(n_languages - 1))
    return materialize(
        matched.select("gram", F.transform(lang_indices, neg_log_prob).alias("bits")),
        "gram-bits",
    )


def _best_language_index(scores: Column) -> Column:
    return F.array_position(scores["bits"], F.array_min(scores["bits"])).cast("int") - 1


def _log_posterior(scores: Column, lang_idx: Column, temperature: float) -> Column:
    """Return a language's log posterior. Logits scale with sqrt(length) because symbols are strongly correlated."""

    def logit(bits: Column) -> Column:
        return (
            (F.array_min(scores["bits"]) - bits)
            * F.sqrt(scores["length"])
            / temperature
        )

    normalizer = F.aggregate(
        scores["bits"], F.lit(0.0), lambda acc, bits: acc + F.exp(logit(bits))
    )
    return logit(F.get(scores["bits"], lang_idx)) - F.log(normalizer)


def _excess_cross_entropy(
    scores: Column, lang_idx: Column, baseline_bits: Sequence[float]
) -> Column:
    baseline = F.get(
        F.lit([float(bits) for bits in baseline_bits]).cast("array<double>"), lang_idx
    )
    length_weight = F.sqrt(scores["length"] / (scores["length"] + _SHORT_TEXT_LENGTH))
    return (F.try_divide(F.get(scores["bits"], lang_idx), baseline) - 1) * length_weight


def _suffix_mask(n_symbols: int) -> np.uint64:
    return np.uint64((1 << n_symbols * _SYMBOL_BITS) - 1)


@cache
def _symbol_table() -> np.ndarray:
    """Map code points to 16-bit symbols. Letters above U+FFFF are hashed into the 2,048 surrogate code points."""
    letters = lowercase_letter_table()
    return np.where(letters > 0xFFFF, 0xD800 + letters % 0x800, letters).astype(
        np.uint16
    )
