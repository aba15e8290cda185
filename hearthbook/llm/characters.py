"""Vectorized tokenization and hashing of batches of texts with NumPy."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from hearthbook.llm.workers import offsets

_HASH_BASE = 0x9E3779B97F4A7C15
# A polynomial hash modulo 2**64 has known collisions among long, self-similar strings, so longer spans use xxHash.
_MAX_POLYNOMIAL_LENGTH = 256
_BLOCK_SIZE = 1 << 15


class Spans(NamedTuple):
    """Character spans, such as words: their start and end offsets, and the index of the text containing each."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray


class CodePointBatch:
    """The code points of several texts in one array. Each text is newline-terminated, so no word spans two."""

    def __init__(self, texts: Sequence[str]):
        self.count = len(texts)
        self.codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        self.bounds = offsets([len(text) + 1 for text in texts])

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of characters where ``mask`` is true. It must be false at newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return Spans(
            starts,
            ends,
            np.repeat(
                np.arange(self.count), np.diff(np.searchsorted(starts, self.bounds))
            ),
        )

    def visible(self) -> np.ndarray:
        """Return a mask of all characters except ASCII whitespace (space, and tab through carriage return)."""
        return (self.codes != 0x20) & (self.codes - np.uint32(0x09) > 0x04)

    def per_text(
        self, text_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the items in each text, or sum their ``values`` if given."""
        return np.bincount(text_indices, values, minlength=self.count)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``values[start:end]`` that depends only on its content.

    Adjacent spans that start in the same block share its prefix sums, so table size is independent of text length.
    """
    powers, inverses = _hash_base_powers()
    lengths = ends - starts
    block_starts = starts // _BLOCK_SIZE * _BLOCK_SIZE
    hashes = np.empty(len(starts), np.uint64)
    prefix_sums = np.zeros(len(powers) + 1, np.uint64)
    group_starts = np.flatnonzero(np.diff(block_starts, prepend=-1)).tolist()
    for group in map(slice, group_starts, [*group_starts[1:], len(starts)]):
        block = values[block_starts[group.start] :][: len(powers)]
        np.cumsum(block * powers[: len(block)], out=prefix_sums[1 : len(block) + 1])
        pos = starts[group] - block_starts[group]
        hashes[group] = (
            prefix_sums[pos + np.minimum(lengths[group], _MAX_POLYNOMIAL_LENGTH)]
            - prefix_sums[pos]
        ) * inverses[pos]
    hashes = splitmix64(hashes * np.uint64(_HASH_BASE) + lengths.astype(np.uint64))
    for span in np.flatnonzero(lengths > _MAX_POLYNOMIAL_LENGTH).tolist():
        hashes[span] = xxhash.xxh3_64_intdigest(values[starts[span] : ends[span]].data)
    return hashes


def hash_windows(
    hashes: np.ndarray, text_indices: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every sliding window of ``size`` items within a single text."""
    count = max(len(hashes) - size + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, size):
        combined *= np.uint64(_HASH_BASE)
        combined += hashes[step : step + count]
    starts = np.flatnonzero(
        text_indices[:count] == text_indices[size - 1 : size - 1 + count]
    )
    return splitmix64(combined[starts]), starts


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first appearance, and each value's index among them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def factorize_per_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Assign integer codes in order of first appearance. Equal hashes within the same text share a code."""
    return factorize(hashes + text_indices.astype(np.uint64))[1]


def first_occurrence_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask of each code's first occurrence. Codes must be assigned in order of first appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def all_characters() -> np.ndarray:
    """Return all Unicode characters indexed by code point, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def lowercase_letter_table() -> np.ndarray:
    """Build a code point lookup table mapping letters to lowercase, combining marks to themselves and the rest to 0."""
    characters = all_characters()
    table = np.where(
        np.strings.isalpha(characters), characters.view(np.uint32), np.uint32(0)
    )
    for code in np.flatnonzero(np.strings.isupper(characters) & (table > 0)).tolist():
        table[code] = ord(chr(code).lower()[0])
    marks = [
        code
        for code in range(0x300, 0x2000)
        if unicodedata.category(chr(code)).startswith("M")
    ]
    table[marks] = marks
    return table


@cache
def _hash_base_powers() -> tuple[np.ndarray, np.ndarray]:
    count = _BLOCK_SIZE + _MAX_POLYNOMIAL_LENGTH
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
