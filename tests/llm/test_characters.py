import tracemalloc

import numpy as np

from hearthbook.llm.characters import hash_spans


def test_span_hash_is_independent_of_position_and_order():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 0x110000, 100_000).astype(np.uint32)
    starts = np.concatenate(
        [np.arange(32_500, 32_800), rng.integers(0, len(values), 300), [len(values)]]
    )
    ends = np.minimum(
        starts + rng.choice([0, 1, 7, 255, 256, 257, 40_000], len(starts)), len(values)
    )
    expected = [
        hash_spans(values[start:end], np.array([0]), np.array([end - start]))
        for start, end in zip(starts, ends)
    ]
    hashes = hash_spans(values, starts, ends)
    assert np.array_equal(hashes, np.concatenate(expected))
    assert len(set(hashes)) == len(
        {values[start:end].tobytes() for start, end in zip(starts, ends)}
    )


def test_hashing_peak_memory_is_below_input_size():
    values = np.ones(8_000_000, np.uint32)
    starts = np.arange(0, len(values), 100)
    tracemalloc.start()
    try:
        hash_spans(values, starts, starts + 99)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < values.nbytes
