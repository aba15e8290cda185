"""Score toxicity by matching clauses against the attack grammar, using a lexicon learned from labelled data."""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.attack_grammar import ATTACK, LEXICON, GrammarConfig, WordRole
from hearthbook.llm.characters import (
    CodePointBatch,
    lowercase_letter_table,
    hash_spans,
    factorize,
)
from hearthbook.llm.corpus import sample_labelled_documents, with_struct_fields
from hearthbook.llm.workers import (
    from_lists,
    map_batches,
    iter_slices,
    decode_strings,
    make_text_udf,
    to_utf8,
)
from hearthbook.sources.scratch import materialize

MAX_LABELLED_ROWS = 50_000

_WORD_ROLES = {word: role for role, words in LEXICON.items() for word in words.split()}
_SEED_LEXICON = {
    word: 0.9
    for word, role in _WORD_ROLES.items()
    if role in (WordRole.INSULT, WordRole.THREAT)
}
_CLAUSE_TERMINATORS = [*map(ord, "\n.!?;。")]

# Weight of a seed word's prior, expressed as a number of labelled documents.
_SEED_PSEUDO_COUNT = 4.0
# Subtracted from a non-seed word's expected count in each iteration, so words explained by others decay to zero.
_DISCOUNT = 0.5
_EM_ITERATIONS = 40
_MIN_WORD_WEIGHT = 0.05
# Words that share a prefix of this length with another learned word are seeded in a second fit, with the prior below.
_STEM_LENGTH = 5
_RELATED_WORD_FACTOR = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters of the noisy-OR toxicity model. The defaults work without training.

    ``lexicon`` maps each lowercase attack word to the probability that an attack using it makes a text toxic.
    ``background`` is the probability that a text with no attack is toxic.
    """

    lexicon: Mapping[str, float] = field(default_factory=lambda: dict(_SEED_LEXICON))
    background: float = 0.01
    grammar: GrammarConfig = GrammarConfig()


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add or replace the columns ``score`` (0 to 1), ``n_clauses`` (matched clauses) and ``worst_clause``.

    Each attack word in a clause is weighted by its best path through the grammar, and the score is the probability
    that at least one clause makes the text toxic. Null and empty texts get the background score and a null clause.
    Ties for the worst clause go to the first. Scores depend only on the full text, so duplicate rows get the same
    score. Empty input returns an empty DataFrame.
    """
    matcher = _ClauseMatcher(model.grammar, [*model.lexicon])
    word_probs = [*model.lexicon.values()]

    def score_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str | None]]:
        words = _HashedWords(decode_strings(texts))
        non_toxic_probs = np.full(len(texts), 1.0 - model.background)
        clause_counts = np.zeros(len(texts), np.int64)
        worst_clauses = [(0.0, None)] * len(texts)
        for clause, path_weights in matcher.clauses(words):
            clause_prob = 1 - math.prod(
                1 - word_probs[word_id] * weight
                for word_id, weight in path_weights.items()
            )
            row = words.runs.owners[clause.start]
            non_toxic_probs[row] *= 1 - clause_prob
            clause_counts[row] += 1
            if clause_prob > worst_clauses[row][0]:
                worst_clauses[row] = clause_prob, words.quote(clause)
        return (
            1 - non_toxic_probs,
            clause_counts,
            [clause for _, clause in worst_clauses],
        )

    score_udf = make_text_udf(
        docs.sparkSession,
        score_texts,
        "score double, n_clauses long, worst_clause string",
    )
    return with_struct_fields(docs, score_udf(to_utf8()))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    grammar: GrammarConfig = GrammarConfig(),
    max_rows: int = MAX_LABELLED_ROWS,
) -> ToxicityModel:
    """Extend and reweight the lexicon using the full text of up to ``max_rows`` document IDs with a ``toxic`` label.

    Spark computes each word's document frequency in toxic and non-toxic documents. All words associated with
    toxicity, with no cap on their number, are then fitted jointly, each weighted by its grammar match in the document.
    Null labels are ignored, and the default lexicon is returned unless both classes are present.
    """
    sample_df = materialize(
        sample_labelled_documents(docs, labels, "toxic", max_rows).select(
            to_utf8(), "label"
        ),
        "toxic-sample",
    )
    n_docs, n_toxic = sample_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_toxic in (0, n_docs):
        return ToxicityModel(grammar=grammar)

    candidates_df = materialize(
        _select_candidate_words(sample_df, n_toxic / n_docs), "leaning-words"
    )

    def fit(word_filter: Column, get_prior: Callable[[str], float]) -> ToxicityModel:
        words = sorted(
            word
            for (word,) in candidates_df.filter(F.col("is_seed") | word_filter)
            .select("word")
            .collect()
        )
        priors = np.array([_SEED_LEXICON.get(word, get_prior(word)) for word in words])
        word_probs, background = _fit_noisy_or(
            *_collect_word_weights(sample_df, grammar, words), n_docs, priors
        )
        lexicon = _SEED_LEXICON | dict(zip(words, word_probs.round(6).tolist()))
        lexicon = {
            word: prob for word, prob in lexicon.items() if prob >= _MIN_WORD_WEIGHT
        }
        return ToxicityModel(lexicon, round(background, 6), grammar)

    initial_lexicon = fit(F.col("is_clear"), lambda word: 0.0).lexicon
    stem_counts = Counter(word[:_STEM_LENGTH] for word in initial_lexicon)
    has_known_stem = F.left("word", F.lit(_STEM_LENGTH)).isin(*stem_counts)
    return fit(
        has_known_stem,
        lambda word: _RELATED_WORD_FACTOR
        * (stem_counts[word[:_STEM_LENGTH]] > (word in initial_lexicon)),
    )


def _select_candidate_words(sample_df: DataFrame, base_rate: float) -> DataFrame:
    """Select the seed words and the words whose toxic document rate is closer to 1 than to ``base_rate``.

    ``is_clear`` marks words that would still pass this threshold with one more non-toxic document.
    """
    counts_df = map_batches(
        sample_df, _count_document_frequencies, "word string, n_docs long, n_toxic long"
    )
    counts_df = counts_df.groupBy("word").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_toxic").alias("n_toxic")
    )
    word = F.col("word")
    n_docs = F.col("n_docs")
    threshold = (1 + base_rate) / 2
    smoothed_rate = F.col("n_toxic") / (n_docs + 1)
    counts_df = counts_df.withColumns(
        {"is_seed": word.isin(*_SEED_LEXICON), "is_clear": smoothed_rate > threshold}
    )
    return counts_df.filter(
        F.col("is_seed")
        | (F.col("n_toxic") > threshold * n_docs) & ~word.isin(*_WORD_ROLES)
    )


def _collect_word_weights(
    sample_df: DataFrame, grammar: GrammarConfig, words: Sequence[str]
) -> tuple[np.ndarray, ...]:
    """Collect the toxic documents' word IDs, grammar weights and offsets, plus each word's total weight in the sample."""
    schema = "entries array<int>, weights array<double>"
    match_udf = make_text_udf(
        sample_df.sparkSession, _ClauseMatcher(grammar, words).strongest_uses, schema
    )
    matches_df = materialize(
        with_struct_fields(sample_df, match_udf("text")).drop("text"), "word-uses"
    )
    toxic_table = matches_df.filter("label = 1").toArrow()
    (word_ids, bounds), (weights, _) = (
        from_lists(toxic_table[name].combine_chunks())
        for name in ("entries", "weights")
    )
    totals = dict(
        matches_df.select(F.inline(F.arrays_zip("entries", "weights")))
        .groupBy("entries")
        .sum("weights")
        .collect()
    )
    return (
        word_ids,
        weights,
        bounds,
        np.array([totals.get(word_id, 0.0) for word_id in range(len(words))]),
    )


def _fit_noisy_or(
    word_ids: np.ndarray,
    weights: np.ndarray,
    bounds: np.ndarray,
    exposure: np.ndarray,
    n_docs: int,
    priors: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit the per-word and background probabilities of a noisy-OR model by expectation-maximization.

    Non-toxic documents affect a word only through its ``exposure`` (total grammar weight), so negated uses
    barely lower its probability.
    """
    doc_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    prior_exposure = np.where(priors > 0, _SEED_PSEUDO_COUNT, 0.0)
    prior_counts = np.where(priors > 0, _SEED_PSEUDO_COUNT * priors, -_DISCOUNT)
    word_probs = np.bincount(word_ids, weights, len(priors)) / (exposure + 1)
    background = 0.01
    for _ in range(_EM_ITERATIONS):
        match_probs = word_probs[word_ids] * weights
        toxic_probs = 1 - (1 - background) * np.exp(
            np.bincount(doc_indices, np.log1p(-match_probs), len(bounds) - 1)
        )
        expected_counts = np.bincount(
            word_ids, match_probs / toxic_probs[doc_indices], len(priors)
        )
        word_probs = np.clip(
            (expected_counts + prior_counts)
            / np.maximum(exposure + prior_exposure, 1e-9),
            0,
            0.99,
        )
        background = (background * (1 / toxic_probs).sum() + 0.1) / (n_docs + 1)
    return word_probs, float(background)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Sequence]:
    """Yield each slice's distinct words with their total and toxic document counts."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], 1 << 21):
            words = _HashedWords(decode_strings(batch["text"][row_slice]))
            unique_hashes, word_ids = factorize(words.hashes)
            doc_word_pairs = np.sort(words.runs.owners << 32 | word_ids)
            doc_indices, doc_word_ids = np.divmod(
                doc_word_pairs[np.diff(doc_word_pairs, prepend=-1) > 0], 1 << 32
            )
            is_toxic = batch["label"][row_slice].to_numpy()[doc_indices] == 1
            example_indices = np.empty(len(unique_hashes), np.intp)
            example_indices[word_ids] = np.arange(len(word_ids))
            yield words.spell(example_indices), np.bincount(doc_word_ids), np.bincount(
                doc_word_ids[is_toxic], minlength=len(unique_hashes)
            )


class _HashedWords:
    """The words (runs of letters) in a batch of texts, with case-insensitive hashes."""

    def __init__(self, texts: Sequence[str]):
        self.characters = CodePointBatch(texts)
        self._folded = lowercase_letter_table().take(self.characters.codes)
        self.runs = self.characters.runs(self._folded > 0)
        self.hashes = hash_spans(self._folded, self.runs.starts, self.runs.ends)

    def clauses_with(self, word_indices: np.ndarray) -> Iterator[slice]:
        """Return a slice of word indices for each clause that contains any of the given words."""
        clause_ends = np.flatnonzero(
            np.isin(self.characters.codes, _CLAUSE_TERMINATORS, kind="sort")
        )
        bounds = np.append(0, np.searchsorted(self.runs.starts, clause_ends))
        clause_indices = np.unique(np.searchsorted(bounds, word_indices, "right"))
        return map(
            slice, bounds[clause_indices - 1].tolist(), bounds[clause_indices].tolist()
        )

    def quote(self, word_slice: slice) -> str:
        codes = self.characters.codes[
            self.runs.starts[word_slice.start] : self.runs.ends[word_slice.stop - 1]
        ]
        return codes.tobytes().decode("utf-32-le")

    def spell(self, word_indices: np.ndarray) -> list[str]:
        lowercase_text = self._folded.tobytes().decode("utf-32-le")
        return [
            lowercase_text[span]
            for span in map(
                slice,
                self.runs.starts[word_indices].tolist(),
                self.runs.ends[word_indices].tolist(),
            )
        ]


class _ClauseMatcher:
    """Finds clauses that contain attack words and scores them against the grammar."""

    def __init__(self, grammar: GrammarConfig, attack_words: Sequence[str]):
        vocabulary = [*dict.fromkeys([*attack_words, *_WORD_ROLES])]
        characters = CodePointBatch(vocabulary)
        self._hashes = pa.array(
            hash_spans(
                characters.codes, characters.bounds[:-1], characters.bounds[1:] - 1
            )
        )
        self._roles = np.array(
            [
                *[_WORD_ROLES.get(word, WordRole.INSULT) for word in vocabulary],
                WordRole.PLAIN,
            ]
        )
        self._attacking = len(attack_words)
        self._machine = grammar.machine()

    def clauses(self, words: _HashedWords) -> Iterator[tuple[slice, dict[int, float]]]:
        """Yield each matching clause with a mapping from attack word ID to its best path weight."""
        word_ids = pc.index_in(words.hashes, self._hashes).fill_null(-1).to_numpy()
        is_attack_word = (word_ids >= 0) & (word_ids < self._attacking)
        for clause in words.clauses_with(np.flatnonzero(is_attack_word)):
            clause_word_ids, roles = (
                word_ids[clause],
                self._roles[word_ids[clause]].tolist(),
            )
            attack_word_ids = np.unique(
                clause_word_ids[is_attack_word[clause]]
            ).tolist()
            yield clause, {
                word_id: self._machine.best_path(
                    roles, (clause_word_ids == word_id).tolist(), ATTACK
                )
                for word_id in attack_word_ids
            }

    def strongest_uses(
        self, texts: pa.Array
    ) -> tuple[list[list[int]], list[list[float]]]:
        """Return each text's attack word IDs and their maximum path weights across its clauses."""
        words = _HashedWords(decode_strings(texts))
        max_weights = [Counter() for _ in range(len(texts))]
        for clause, path_weights in self.clauses(words):
            max_weights[words.runs.owners[clause.start]] |= path_weights
        return [[*weights] for weights in max_weights], [
            [*weights.values()] for weights in max_weights
        ]
