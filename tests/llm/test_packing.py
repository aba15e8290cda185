import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthbook.llm import queries
from hearthbook.llm.packing import (
    PackingConfig,
    assemble_sequences,
    assign_pieces,
    pack_documents,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_sample_dir


def check_contiguous_lengths(spans) -> dict[int, int]:
    """Assert that each key's (key, start, length) spans are contiguous from 0 and return the total length per key."""
    spans_by_key = defaultdict(list)
    for key, start, length in sorted(spans):
        spans_by_key[key].append((start, length))
    for starts, lengths in (zip(*key_spans) for key_spans in spans_by_key.values()):
        assert min(lengths) > 0 and list(starts) == [0, *accumulate(lengths)][:-1]
    return {key: sum(key_spans[-1]) for key, key_spans in spans_by_key.items()}


@settings(max_examples=300, deadline=None, database=None)
@given(
    lengths=st.lists(st.integers(1, 200), max_size=60), shortest_cut=st.integers(1, 70)
)
def test_assigns_every_token_exactly_once(lengths, shortest_cut):
    pieces = assign_pieces(
        lengths, PackingConfig(capacity=64, shortest_cut=shortest_cut)
    )
    assert check_contiguous_lengths(pieces[:, :3].tolist()) == dict(enumerate(lengths))
    sequence_lengths = check_contiguous_lengths(pieces[:, [3, 4, 2]].tolist())
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values(), default=0) <= 64
    )


def test_assigns_piece_to_lowest_cost_sequence_not_shortest():
    def find_doc_packed_with_last(quadratic: float) -> int:
        sequence_ids = assign_pieces(
            [60, 35, 30, 10], PackingConfig(capacity=100, quadratic=quadratic)
        )[:, 3].tolist()
        return sequence_ids.index(sequence_ids[3])

    assert (find_doc_packed_with_last(0), find_doc_packed_with_last(1)) == (0, 1)


def test_balances_costs_better_than_sequential_packing():
    lengths = random.Random(1).choices(range(20, 500), k=3000)
    config = PackingConfig()
    pieces = assign_pieces(lengths, config)
    boundaries = np.union1d(
        np.cumsum(lengths), np.arange(0, sum(lengths), config.capacity)
    )
    sequential_costs = np.bincount(
        boundaries[:-1] // config.capacity, config.cost(np.diff(boundaries))
    )[:-1]
    balanced_costs = np.bincount(pieces[:, 3], config.cost(pieces[:, 2]))
    assert np.subtract(*np.percentile(balanced_costs, [95, 5])) < np.subtract(
        *np.percentile(sequential_costs, [95, 5])
    )
    assert balanced_costs.max() < sequential_costs.max()


def test_packs_entire_sample_with_minimal_padding_and_no_shuffle(
    spark, sample, byte_tokenizer
):
    packed_df = queries.packed_pieces(spark, get_sample_dir("sf0.01"))
    pieces = packed_df.collect()
    tokens_by_doc = {
        row.doc_id: [*reference_token_ids(byte_tokenizer, row.text), 0]
        for row in sample
    }
    assert check_contiguous_lengths((p.doc_id, p.start, p.length) for p in pieces) == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(tokens_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
    sequence_lengths = check_contiguous_lengths(
        (p.sequence_id, p.offset, p.length) for p in pieces
    ).values()
    assert max(sequence_lengths) == 1024 and sum(sequence_lengths) > 0.995 * 1024 * len(
        sequence_lengths
    )
    assert "Exchange" not in packed_df._jdf.queryExecution().executedPlan().toString()


def test_assembles_sequences_across_multiple_pools_and_partitions(
    spark, byte_tokenizer
):
    docs_df = documents(
        spark, [(n, generate_text(n, seed=n)) for n in range(80)]
    ).repartition(3)
    packed_df = pack_documents(
        docs_df,
        byte_tokenizer,
        0,
        PackingConfig(capacity=64, shortest_cut=4, pool_tokens=500),
    )
    sequences_by_id = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=9, capacity=64).collect()
    }
    for piece in packed_df.collect():
        assert (
            sequences_by_id[piece.sequence_id]
            .token_ids[4 * piece.offset :]
            .startswith(piece.token_ids)
        )
    for row in sequences_by_id.values():
        assert np.frombuffer(row.token_ids, "<u4")[sum(row.lengths) :].tolist() == [
            9
        ] * (64 - sum(row.lengths))


def test_preserves_all_tokens_of_edge_case_rows(odd_docs, no_docs, byte_tokenizer):
    actual = Counter()
    for piece in pack_documents(
        with_conflicting_columns(odd_docs, "partition", "start"), byte_tokenizer, 0
    ).collect():
        actual.update(
            (piece.doc_id, *indexed_token)
            for indexed_token in enumerate(
                np.frombuffer(piece.token_ids, "<u4"), piece.start
            )
        )
    expected = [
        (doc_id, *indexed_token)
        for doc_id, text in EDGE_CASE_ROWS
        for indexed_token in enumerate([*reference_token_ids(byte_tokenizer, text), 0])
    ]
    assert actual == Counter(expected)
    assert pack_documents(no_docs, byte_tokenizer, 0).collect() == []
