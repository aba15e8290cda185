import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from hearthbook.llm import corpus, near_dedup, queries
from hearthbook.llm.components import connected_components
from hearthbook.llm.minhash import MinHash
from hearthbook.llm.near_dedup import find_near_duplicates
from hearthbook.operators.compose import create_report_df
from tests.llm.texts import (
    LONG_TEXT,
    LOWER_ASCII,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import get_sample_dir


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_dedup(rows, shingle_size: int) -> Counter:
    shingles = {}
    for doc_id, text in rows:
        tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))
        shingles[doc_id] = {
            " ".join(tokens[n : n + shingle_size])
            for n in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= 80 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    component_ids = reference_connected_components(shingles, edges)
    return Counter(
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    )


def test_sample_matches_brute_force(spark, sample):
    rows = queries.near_duplicate_groups(spark, get_sample_dir("sf0.01")).collect()
    assert Counter(map(tuple, rows)) == brute_force_near_dedup(
        [(doc.doc_id, doc.text) for doc in sample], 4
    )


def test_tiling_preserves_edges_in_large_cluster_near_threshold(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 12)
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    rng = random.Random(3)
    texts = [words(150, seed=20)]
    for n in range(300):
        edited = list(rng.choice([texts[0], texts[0], rng.choice(texts)]))
        for position in rng.sample(range(150), rng.randint(0, 6)):
            edited[position] = f"edit{n}"
        texts.append(edited)
    rows = list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))
    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert Counter(map(tuple, actual)) == brute_force_near_dedup(rows, 5)
    assert 30 < sum(row.kept for row in actual) < 200


def test_handles_edge_case_rows_short_texts_and_ties(spark, no_docs):
    base_words = words(24, seed=21)
    edge_case_texts = [
        "WORD",
        "word word",
        "école",
        "ÉCOLE",
        " ".join(base_words),
        "\n".join(base_words[:20]),
        " ".join(base_words[5:]),
    ]
    rows_with_id = [row for row in EDGE_CASE_ROWS if row[0] is not None] + list(
        enumerate([*edge_case_texts, f"{LONG_TEXT} more"], 20)
    )
    docs_df = documents(
        spark, [*rows_with_id, (None, None), (None, "word"), (None, "alone")]
    )
    actual = find_near_duplicates(
        with_conflicting_columns(docs_df, "kept", "bucket", "signature")
    ).collect()
    expected_null_id_rows = Counter(
        [(None, 0, None, True), (None, 1, 4, False), (None, 1, None, True)]
    )
    assert (
        Counter(map(tuple, actual))
        == brute_force_near_dedup(rows_with_id, 5) + expected_null_id_rows
    )
    assert {
        row.doc_id: row.component_id for row in actual if row.doc_id and not row.kept
    } == {20: 4, 25: 24, 27: 5}
    assert find_near_duplicates(no_docs).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_jaccard_estimates_are_unbiased_and_accept_pairs_at_threshold(bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    for n_shared in (0, 50, 80):
        n_unique = (100 - n_shared) // 2
        texts = [
            " ".join(f"{pair}.{offset + n}" for n in range(n_unique + n_shared))
            for pair in range(300)
            for offset in (0, n_unique)
        ]
        min_hashes = minhash.minima(*minhash.shingle_sets(texts))
        signatures = minhash.pack(min_hashes)
        band_keys = minhash.band_keys(min_hashes)
        estimates = minhash.estimate(signatures[::2], signatures[1::2])
        assert estimates.mean() == pytest.approx(n_shared / 100, abs=0.015)
        assert np.mean(band_keys[::2] == band_keys[1::2]) == pytest.approx(
            (n_shared / 100) ** minhash.rows, abs=0.015
        )
    assert estimates.min() >= minhash.lowest_estimate > 0.5


@pytest.mark.parametrize("edges_per_task", [60, 1000])
def test_connected_components_on_chain_and_star_graphs(spark, edges_per_task):
    chain = random.Random(4).sample(range(-100, 100), 120)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, n) for n in range(450, 550)],
        (900, 901),
        (901, 900),
    ]
    actual = connected_components(
        create_report_df(spark, edges, "a long, b long"), edges_per_task
    ).collect()
    assert dict(actual) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
