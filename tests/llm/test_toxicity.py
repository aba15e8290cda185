# The insults and threats in this file are synthetic test data.

from collections import Counter

import pytest

from hearthbook.llm import queries
from hearthbook.llm.toxicity import ToxicityModel, train_toxicity_model, score_toxicity
from hearthbook.llm.transducers import Transducer
from hearthbook.operators.compose import create_report_df
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import get_sample_dir

LABELS_SCHEMA = "doc_id long, toxic int"


def collect_toxicity_scores(
    spark, texts: list[str], model: ToxicityModel
) -> list[float]:
    return [
        row.score
        for row in sorted(
            score_toxicity(documents(spark, enumerate(texts)), model).collect()
        )
    ]


def test_transducer_composition_chains_outputs_and_multiplies_weights():
    swap = Transducer(
        0,
        lambda state, symbol: [
            (0, "b" if symbol == "a" else "a", 0.5),
            (0, symbol, 0.1),
        ],
    )
    two_bs = Transducer(
        0,
        lambda n, symbol: [(n + 1, "x", 1.0)] * (symbol == "b" and n < 2),
        lambda n: float(n == 2),
    )
    composed = swap.then(two_bs).expand("ab")
    weights = [
        composed.best_path(text, [1.0, 0.5, 1.0], "x")
        for text in ("aa", "ab", "a", "aaa")
    ]
    assert weights == pytest.approx([0.125, 0.025, 0, 0])


def test_clause_scores_follow_grammar_rules(spark):
    cases = {
        "You are an IDIOT.": 0.9,
        "What a stupid plan.": 0.9 * 0.8,
        "You aren't an idiot.": 0.9 * 0.15,
        "Not at all. You idiot!": 0.9,
        "It is not hard to see that you are an idiot": 0.9,
        "She said you are a moron.": 0.9 * 0.35,
        "I will kill you.": 0.9,
        "I will never hurt you.": 0.9 * 0.15,
        "Kill the process.": 0.9 * 0.4 * 0.3,
        "You stupid, stupid fellow.": 0.9,
        "You stupid idiot.": 0.99,
        "You idiot. You moron.": 0.99,
        "Du bist kein Trottel.": 0.9 * 0.15,
        "An idiotype is a part of an antibody.": 0,
    }
    assert collect_toxicity_scores(
        spark, list(cases), ToxicityModel(background=0)
    ) == pytest.approx(list(cases.values()))


def test_training_learns_new_words_and_downweights_benign_seed_words(spark):
    suffixes = [
        "A zorblat here.",
        "A quux there, or a zorblat.",
        "The quux is stupid.",
        "Stupid.",
        "",
    ]
    rows = [(n, f"{generate_text(40, seed=n)} {suffixes[n % 5]}") for n in range(200)]
    labels_df = create_report_df(
        spark,
        [(n, int(n % 5 < 2)) for n in range(200)] + [(0, None), (None, 1), (999, 1)],
        LABELS_SCHEMA,
    )
    model = train_toxicity_model(
        with_conflicting_columns(
            documents(spark, [*rows, (200, None)]), "label", "draw"
        ),
        labels_df,
    )
    assert [
        score >= 0.5
        for score in collect_toxicity_scores(
            spark, ["Zorblat!", "Quux!", "Stupid!", "Moron!"], model
        )
    ] == [1, 0, 0, 1]


def test_training_learns_all_toxic_words_in_large_vocabulary(spark):
    insults = [f"zq{word}" for word in sorted(set(words(2_500, seed=20)))]
    texts = [f"You {word}." for word in insults] * 3 + ["Good morning."] * 5 * len(
        insults
    )
    labels_df = create_report_df(
        spark,
        [(n, int(n < 3 * len(insults))) for n in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = train_toxicity_model(documents(spark, enumerate(texts)), labels_df)
    assert (
        len(insults) > 2_300
        and [word for word in insults if model.lexicon.get(word, 0) < 0.5] == []
    )


def test_negated_uses_do_not_downweight_toxic_word(spark):
    texts = [
        "You idiot.",
        "You are no idiot.",
        "Nobody is an idiot.",
        "She said he is no idiot.",
    ]
    labels_df = create_report_df(
        spark, [(n, int(n % 4 == 0)) for n in range(200)], LABELS_SCHEMA
    )
    model = train_toxicity_model(documents(spark, enumerate(texts * 50)), labels_df)
    assert [score >= 0.5 for score in collect_toxicity_scores(spark, texts, model)] == [
        1,
        0,
        0,
        0,
    ]


def test_detects_toxic_documents_in_holdout_set(spark):
    scores_df = queries.toxicity_scores(spark, get_sample_dir("sf0.1"))
    holdout_df = scores_df.join(
        spark.read.parquet(f"{get_sample_dir('sf0.1')}/labels.parquet"), "doc_id"
    ).filter("held_out")
    confusion_matrix = Counter(holdout_df.select("toxic", "predicted").collect())
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_handles_edge_case_rows_and_missing_labels(spark, odd_docs, no_docs):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} You scum. You loser.")]),
        "score",
    )
    rows = score_toxicity(
        docs_df,
        train_toxicity_model(odd_docs, create_report_df(spark, [], LABELS_SCHEMA)),
    ).collect()
    assert [(row.n_clauses, row.worst_clause) for row in rows if row.doc_id == 9] == [
        (2, "You scum")
    ]
    assert [row.score for row in rows if row.doc_id not in (5, 9)] == pytest.approx(
        [0.01] * (len(EDGE_CASE_ROWS) - 1)
    )
    empty_text_model = train_toxicity_model(
        odd_docs, create_report_df(spark, [(1, 1), (2, 0)], LABELS_SCHEMA)
    )
    assert score_toxicity(no_docs, empty_text_model).collect() == []
