import random
from collections import Counter

import pytest

from hearthbook.llm.token_ledger import TokenLedger, count_tokens
from hearthbook.operators.compose import create_report_df
from hearthbook.sources.published import TableSet
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    reference_token_ids,
    with_conflicting_columns,
)

TOKEN_COUNTS_SCHEMA = (
    "doc_id long, source string, lang string, tokenizer string, n_tokens long"
)


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path))


def totals(ledger: TokenLedger) -> dict[tuple, tuple]:
    return {row[:3]: row[3:] for row in ledger.totals().collect()}


def test_counts_tokens_per_row_and_tokenizer(
    odd_docs, no_docs, byte_tokenizer, word_tokenizer
):
    tokenizers = [byte_tokenizer, word_tokenizer]
    actual = count_tokens(
        with_conflicting_columns(odd_docs, "counts", "tokenizer", "n_tokens"),
        tokenizers,
    ).collect()
    expected = [
        (doc_id, tok.version, len(reference_token_ids(tok, text)))
        for doc_id, text in EDGE_CASE_ROWS
        for tok in tokenizers
    ]
    assert Counter(
        (row.doc_id, row.tokenizer, row.n_tokens) for row in actual
    ) == Counter(expected)
    assert count_tokens(no_docs, tokenizers).collect() == []


def test_incremental_totals_match_full_recompute_after_each_batch(spark, ledger):
    rng, state, sources = random.Random(5), {}, ["web", "books", None]
    for batch in range(3):
        deleted_ids = rng.sample(range(60), 12)
        keys = rng.sample(
            [(doc_id, version) for doc_id in range(50) for version in ("v1", "v2")], 50
        )
        upserts = {
            key: (rng.choice(sources), rng.choice(["en", None]), rng.randrange(99))
            for key in keys
        }
        rows = [
            (doc_id, source, lang, version, n)
            for (doc_id, version), (source, lang, n) in upserts.items()
        ]
        deletes_df = create_report_df(
            spark, [(doc_id,) for doc_id in deleted_ids * 2], "doc_id long"
        )
        assert ledger.commit(
            f"batch-{batch}",
            create_report_df(spark, rows, TOKEN_COUNTS_SCHEMA),
            deletes_df,
        )

        state = {
            key: value for key, value in state.items() if key[0] not in deleted_ids
        } | upserts
        expected = {}
        for (_, version), (source, lang, n) in state.items():
            n_docs, n_tokens = expected.get((source, lang, version), (0, 0))
            expected[source, lang, version] = (n_docs + 1, n_tokens + n)
        assert totals(ledger) == expected


def test_commit_is_idempotent_after_crash_or_later_batch(spark, ledger, monkeypatch):
    first_df, second_df = (
        create_report_df(spark, [(1, "web", "en", "v1", n)], TOKEN_COUNTS_SCHEMA)
        for n in (10, 7)
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(TableSet, "publish", lambda self: 1 / 0)
        ledger.commit("first", first_df)
    assert totals(ledger) == {}
    assert [
        ledger.commit(*batch)
        for batch in (("first", first_df), ("second", second_df), ("first", first_df))
    ] == [1, 1, 0]
    assert totals(ledger) == {("web", "en", "v1"): (1, 7)}


def test_handles_duplicates_nulls_and_empty_batches(spark, ledger):
    rows = [(1, "web", "en", "v1", 5)] * 2 + [
        (1, "web", "en", "v1", 9),
        (2, "web", "en", "v1", None),
    ]
    rows += [(None, None, None, "v1", 3)] * 2
    ledger.commit(
        "odd",
        with_conflicting_columns(
            create_report_df(spark, rows, TOKEN_COUNTS_SCHEMA), "n_docs", "chosen"
        ),
    )
    ledger.commit("empty", create_report_df(spark, [], TOKEN_COUNTS_SCHEMA))
    assert totals(ledger) == {("web", "en", "v1"): (2, 9), (None, None, "v1"): (2, 6)}
    ledger.commit(
        "deletes", deletes=create_report_df(spark, [(1,), (2,), (None,)], "doc_id long")
    )
    assert totals(ledger) == {(None, None, "v1"): (2, 6)}
