from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from hearthbook.operators.compose import create_report_df
from hearthbook.sources.scratch import materialize
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
    words,
)

# The low-quality documents and the email address are synthetic test data.
CLEAN_DOCS = [(n, generate_text(120, seed=n)) for n in range(100, 160)]
LOW_QUALITY_DOCS = [(n, "$$$ | ".join(words(120, seed=n))) for n in range(200, 220)]
BENCHMARK_TEXT = generate_text(24, seed=300)
INJECTED_DOCS = [
    (400, CLEAN_DOCS[0][1]),
    (401, f"{CLEAN_DOCS[1][1]} More."),
    (402, f"{generate_text(80, seed=402)} {BENCHMARK_TEXT}"),
    (403, f"{generate_text(80, seed=403)} Mail tom@example.com"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS[:40]] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS[:12]
    ]
    tables = {
        "documents": documents(spark, CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS),
        "labels": create_report_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_report_df(
            spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_packs_only_clean_and_masked_text(spark, folder, byte_tokenizer):
    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4").tolist()
        )
    expected = [*CLEAN_DOCS, (403, f"{generate_text(80, seed=403)} Mail [EMAIL]")]
    assert tokens_by_doc == {
        doc_id: [*reference_token_ids(byte_tokenizer, text), 0]
        for doc_id, text in expected
    }


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality", [5, 6, 7, 7, None]),
        ("near_dedup", [1, 2, 3, 4, 5, 6, 7, -8, None, None]),
        ("decontamination", [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
        ("pii", [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_preserves_schema(
    spark, folder, odd_docs, no_docs, name, kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = with_conflicting_columns(
        odd_docs.select(*reversed(odd_docs.columns)), "kept", "rows", "doc", "pii"
    )
    result_df = materialize(stage(spark, docs_df, folder), name)
    assert result_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(kept)
    assert set(result_df.collect()) <= set(docs_df.collect())
    assert stage(spark, no_docs, folder).collect() == []
