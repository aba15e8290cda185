import random
import re
from collections import Counter

from hearthbook.llm import corpus, decontamination, queries, sql
from hearthbook.llm.decontamination import drop_contaminated, find_contamination
from hearthbook.operators.compose import create_report_df
from hearthbook.operators.lookup import lookup_join
from tests.llm.texts import (
    LONG_TEXT,
    LOWER_ASCII,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import assert_matches_sql, get_sample_dir

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_ASCII)
    )


def brute_force_contamination(rows, items) -> Counter:
    item_ids_by_ngram, results = {}, Counter()
    for item_id, text in items:
        tokens = split_words(text)
        for start in range(max(len(tokens) - 9, bool(tokens))):
            item_ids_by_ngram.setdefault(tuple(tokens[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        tokens = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - size + 1):
                if (ngram := tuple(tokens[start : start + size])) in item_ids_by_ngram:
                    hit_positions.update(range(start + 1, start + size + 1))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        results[
            doc_id,
            len(tokens),
            len(hit_positions),
            tuple(sorted(map(str, matched_ids))),
            tuple(sorted(hit_positions)),
            bool(hit_positions),
        ] += 1
    return results


def run_contamination_check(spark, docs_df, items) -> Counter:
    results = Counter()
    for row in find_contamination(
        docs_df, create_report_df(spark, items, BENCHMARK_SCHEMA)
    ).collect():
        hit_positions = tuple(
            position for first, last in row.spans for position in range(first, last + 1)
        )
        results[
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(row.item_ids),
            hit_positions,
            row.contaminated,
        ] += 1
    return results


def test_sample_matches_reference_sql(spark):
    overlap_df = queries.benchmark_overlap(spark, get_sample_dir("sf0.01"))
    assert_matches_sql(overlap_df, get_sample_dir("sf0.01"), sql.BENCHMARK_OVERLAP)
    assert not overlap_df.filter("contaminated").isEmpty()


def test_finds_all_ngram_matches_for_repetitive_texts_and_short_items(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    rng = random.Random(8)
    items = [
        (n, " ".join(rng.choices("ab" if n > 5 else "abcdef", k=n)))
        for n in range(1, 25)
    ]
    rows = [
        (n, " ".join(rng.choices(rng.choice(["a", "ab", "aab", "abcdef"]), k=n)))
        for n in range(150)
    ]
    assert run_contamination_check(
        spark, documents(spark, rows), items
    ) == brute_force_contamination(rows, items)


def test_flags_ten_word_overlap_at_any_offset_but_not_nine(spark):
    item_words = words(30, seed=30)
    passages = {
        n * 100 + size: "-".join(item_words[n % 20 :][:size]).upper()
        for n in range(260)
        for size in (9, 10)
    }
    rows = [
        (key, f"{'own, ' * (key // 100)}{passage}!")
        for key, passage in passages.items()
    ]
    actual = run_contamination_check(
        spark, documents(spark, rows), [(1, " ".join(item_words))]
    )
    assert {(doc_id, n_hit) for doc_id, _, n_hit, *_ in actual} == {
        (key, 10 * (key % 100 == 10)) for key, _ in rows
    }


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    def make_text_with_common_phrase(seed: int) -> str:
        filler = words(12, seed)
        return " ".join(
            [
                *filler[:6],
                "which of the following statements is the most accurate",
                *filler[6:],
            ]
        )

    joined_dfs = []

    def spy_lookup_join(*args, **kwargs):
        joined_dfs.append(lookup_join(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(decontamination, "lookup_join", spy_lookup_join)
    items = [(n, make_text_with_common_phrase(n)) for n in range(200)]
    rows = [(n, make_text_with_common_phrase(n)) for n in range(199, 400)]
    assert run_contamination_check(
        spark, documents(spark, rows), items
    ) == brute_force_contamination(rows, items)
    assert 0 < sum(joined_df.count() for joined_df in joined_dfs) < len(rows)


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs, no_docs):
    items = [
        (10, LONG_TEXT[-200:]),
        (9, LONG_TEXT[-150:]),
        (9, LONG_TEXT[-150:]),
        (None, "WORD"),
        (3, None),
        (4, "?!"),
    ]
    items += [(5, "école"), (6, "İSTANBUL"), (7, EDGE_CASE_ROWS[6][1])]
    docs_df = with_conflicting_columns(
        odd_docs, "doc", "digest", "words", "fingerprint", "n_hit"
    )
    assert run_contamination_check(spark, docs_df, items) == brute_force_contamination(
        EDGE_CASE_ROWS, items
    )
    clean_rows = drop_contaminated(
        docs_df, create_report_df(spark, items, BENCHMARK_SCHEMA)
    ).collect()
    assert Counter(clean_rows) == Counter(
        row for row in docs_df.collect() if row.doc_id not in (4, 5, 6, 7)
    )
    assert run_contamination_check(spark, odd_docs, []) == brute_force_contamination(
        EDGE_CASE_ROWS, []
    )
    assert not run_contamination_check(spark, no_docs, items)
