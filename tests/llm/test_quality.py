import re
from collections import Counter

import pytest

from hearthbook.llm import queries
from hearthbook.llm.corpus import in_fold, read_table
from hearthbook.llm.quality import drop_low_quality, score_quality, train_quality_model
from hearthbook.operators.compose import create_report_df
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import get_sample_dir

LABELS_SCHEMA = "doc_id long, quality int"
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    tokens = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_sample_metrics_match_reference(spark, sample):
    rows = sorted(queries.quality_verdicts(spark, get_sample_dir("sf0.01")).collect())
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in rows] == [
        reference_quality_metrics(doc.text) for doc in sample
    ]
    assert not any(row.kept and row.base_failed for row in rows)


def test_classifies_held_out_documents_with_calibrated_probabilities(spark):
    docs_df, labels_df = (
        read_table(spark, get_sample_dir("sf0.1"), table)
        for table in ("documents", "labels")
    )
    model = train_quality_model(
        docs_df, labels_df.filter(~in_fold(2, 0)), max_rows=1500, max_bytes=2 << 20
    )
    scored_df = score_quality(
        docs_df.join(labels_df.filter(in_fold(2, 0)), "doc_id"), model
    )
    rows = (
        scored_df.filter("NOT base_failed")
        .select("quality", "kept", "quality_probability")
        .collect()
    )
    for quality in (0, 1):
        is_correct = [
            row.kept == bool(quality) for row in rows if row.quality == quality
        ]
        assert sum(is_correct) > 0.95 * len(is_correct)
    assert sum(row.quality_probability for row in rows) == pytest.approx(
        sum(row.quality for row in rows), rel=0.02
    )


def test_scores_edge_case_rows_and_falls_back_to_base_rules_without_labels(
    spark, no_docs
):
    repeated_words = words(5, seed=4)
    edge_case_texts = [
        "a\n\n \n \na\na\r\n a",
        "x x x x x x",
        *[
            " ".join(repeated_words + words(n, seed=5) + repeated_words)
            for n in (39, 40)
        ],
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                *edge_case_texts,
                generate_text(9, seed=6),
                generate_text(10, seed=6),
                "ab" * 400 + "\n" + "ab" * 400,
            ],
            20,
        ),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "kept", "n_words", "label", "row"
    )
    model = train_quality_model(
        docs_df,
        create_report_df(
            spark, [(7, 1), (7, 1), (1, 0), (5, None), (None, 0)], LABELS_SCHEMA
        ),
    )
    scored_rows = (
        score_quality(docs_df, model)
        .select("doc_id", *METRIC_COLUMNS, "kept")
        .collect()
    )
    assert Counter(map(tuple, scored_rows)) == Counter(
        (
            doc_id,
            *reference_quality_metrics(text),
            not reference_quality_metrics(text)[-1],
        )
        for doc_id, text in rows
    )
    filtered_rows = drop_low_quality(docs_df, model).collect()
    assert Counter(filtered_rows) == Counter(
        row for row in docs_df.collect() if not reference_quality_metrics(row.text)[-1]
    )
    assert (
        score_quality(
            no_docs,
            train_quality_model(no_docs, create_report_df(spark, [], LABELS_SCHEMA)),
        ).collect()
        == []
    )
