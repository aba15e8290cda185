import math
import re
from collections import Counter

import pytest

from hearthbook.llm import queries
from hearthbook.llm.characters import CodePointBatch
from hearthbook.llm.language import (
    identify_language,
    train_language_models,
    extract_ngrams,
)
from tests.llm.texts import documents, generate_text, with_conflicting_columns
from tests.support import get_sample_dir

ALPHABETS = {"soft": "aeioulmnrst", "hard": "aeiokgzxrt", "greek": "αβγδεοσ"}
TRAINING_ROWS = [
    (n, generate_text(30, n, letters), lang)
    for lang, letters in ALPHABETS.items()
    for n in range(100, 250)
]


@pytest.fixture(scope="module")
def models(spark):
    invalid_rows = [
        (1, None, "soft"),
        (2, "123", "digits"),
        (3, generate_text(9, seed=3), None),
    ]
    return train_language_models(
        with_conflicting_columns(
            documents(spark, TRAINING_ROWS + invalid_rows), "gram", "fit"
        ),
        false_rejections=0.05,
    )


@pytest.fixture(scope="module")
def pruned(spark):
    return train_language_models(documents(spark, TRAINING_ROWS), max_grams=2400)


def extract_char_ngrams(text: str) -> list[str]:
    padded = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def kneser_ney_cross_entropy(training_texts: list[str], text: str) -> float:
    counts = {
        4: Counter(
            ngram
            for training_text in training_texts
            for ngram in extract_char_ngrams(training_text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 2.0**-16
        ngram_counts = counts[len(ngram)]
        context_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        count_of_counts = Counter(ngram_counts.values())
        discount = min(
            max(
                count_of_counts[1]
                / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
                0.1,
            ),
            0.9,
        )
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return -sum(
        math.log2(probability(ngram)) for ngram in extract_char_ngrams(text)
    ) / len(extract_char_ngrams(text))


def test_cross_entropies_match_kneser_ney_reference(models):
    texts = ["Salt, 12 MILES!", "a", "zork αβγ?"]
    actual = models.cross_entropies(*extract_ngrams(CodePointBatch(texts)))
    assert models.languages == ["greek", "hard", "soft"]
    for lang_index, lang in enumerate(models.languages):
        training_texts = [text for _, text, label in TRAINING_ROWS if label == lang]
        assert actual[:, lang_index] == pytest.approx(
            [kneser_ney_cross_entropy(training_texts, text) for text in texts], rel=1e-4
        )


def test_identifies_known_languages_and_rejects_unknown(spark, models):
    held_out_rows = [
        (n, generate_text(30, n, letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(20)
    ]
    rows = identify_language(
        documents(spark, [*held_out_rows, (99, generate_text(30, 99, "bcfhjpqvwy"))]),
        models,
    ).collect()
    assert all(
        row.lang_pred == row.lang and row.score > 0.8 for row in rows if row.lang
    )
    assert sum(row.rejected for row in rows if row.lang) < 0.2 * len(held_out_rows)
    assert [
        row.rejected and row.lang_pred in ALPHABETS for row in rows if not row.lang
    ] == [True]


def test_pruned_models_respect_max_grams(pruned):
    assert (
        200
        < sum(len(level.shares.hashes) for levels in pruned.levels for level in levels)
        <= 2400
    )
    cross_entropies = pruned.cross_entropies(
        *extract_ngrams(
            CodePointBatch(
                [generate_text(20, 1, ALPHABETS[lang]) for lang in pruned.languages]
            )
        )
    )
    assert cross_entropies.argmin(axis=1).tolist() == [0, 1, 2]


def test_max_grams_does_not_change_predictions(spark, models, pruned):
    texts = [
        generate_text(30, 7, letters) for letters in [*ALPHABETS.values(), "bcfhjpqvwy"]
    ] * 2 + ["a", "zork αβγ?", None]
    docs_df = documents(spark, enumerate(texts))
    expected, rows = (
        sorted(identify_language(docs_df, model_set).collect())
        for model_set in (models, pruned)
    )
    for row, expected_row in zip(rows, expected, strict=True):
        assert row.lang_pred == expected_row.lang_pred and row.score == pytest.approx(
            expected_row.score, rel=1e-9
        )
        assert row.cross_entropy == (
            pytest.approx(expected_row.cross_entropy, rel=1e-9) if row.text else None
        )
    assert pruned.usual_bits == pytest.approx(models.usual_bits)


def test_accuracy_on_held_out_documents(spark, sample):
    rows = sorted(queries.document_languages(spark, get_sample_dir("sf0.01")).collect())
    is_correct = [
        row.lang_pred == doc.lang
        for row, doc in zip(rows, sample, strict=True)
        if row.held_out
    ]
    assert 200 < len(is_correct) < 300 and sum(is_correct) > 0.98 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_edge_case_rows_and_empty_training_set(odd_docs, no_docs, models):
    rows = identify_language(
        with_conflicting_columns(odd_docs, "score", "lang_pred"), models
    ).collect()
    undetermined = Counter(
        (row.doc_id, row.score, row.rejected) for row in rows if row.lang_pred == "und"
    )
    assert undetermined == Counter((doc_id, 0, True) for doc_id in (1, 2, 3, -8, None))
    assert [row.lang_pred for row in rows if row.doc_id in (5, 7)] == ["soft"] * 3
    assert {
        row.lang_pred
        for row in identify_language(odd_docs, train_language_models(no_docs)).collect()
    } == {"und"}
    assert identify_language(no_docs, models).collect() == []
