"""Word shingling and b-bit MinHash signatures (Li and König, 2010)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from hearthbook.llm.characters import (
    CodePointBatch,
    hash_spans,
    hash_windows,
    splitmix64,
)
from hearthbook.llm.workers import offsets


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and signature operations.

    Two texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent`` %.

    A signature has ``bands * rows`` MinHash values, each truncated to its lowest ``bits`` bits. With the defaults,
    a pair exactly at the threshold matches in no band with a probability of 1 in 8 million, and more similar pairs
    are missed far less often. ``screening_risk`` is the probability that the similarity estimate filters out a
    pair at the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 5
    bits: int = 4
    screening_risk: float = 1e-7

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("bits must be 1, 2, 4, 8 or 16")

    @property
    def size(self) -> int:
        return self.bands * self.rows

    @property
    def signature_words(self) -> int:
        return math.ceil(self.size * self.bits / 64)

    def shingle_sets(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, with per-text offsets.

        Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words``
        words produces a single shingle of all its words.
        """
        code_points = CodePointBatch(texts)
        words = code_points.runs(code_points.visible())
        is_upper = code_points.codes - np.uint32(ord("A")) < 26
        word_hashes = hash_spans(
            code_points.codes + is_upper * np.uint8(32), words.starts, words.ends
        )
        shingles, window_starts = hash_windows(
            word_hashes, words.owners, self.shingle_words
        )
        word_bounds = offsets(code_points.per_text(words.owners))
        bounds = np.searchsorted(window_starts, word_bounds)
        is_short = (np.diff(bounds) == 0) & (np.diff(word_bounds) > 0)
        if is_short.any():
            text_hashes = hash_spans(
                word_hashes, word_bounds[:-1][is_short], word_bounds[1:][is_short]
            )
            shingles = np.insert(shingles, bounds[:-1][is_short], text_hashes)
            bounds = bounds + offsets(is_short)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            shingles[start:end].sort()
        duplicate_idx = np.setdiff1d(
            np.flatnonzero(shingles[1:] == shingles[:-1]) + 1, bounds
        )
        return np.delete(shingles, duplicate_idx), bounds - np.searchsorted(
            duplicate_idx, bounds
        )

    def minima(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each set's minimum under each permutation, rehashed so that the low bits are uniform."""
        non_empty = np.diff(bounds) > 0
        starts = bounds[:-1][non_empty]
        values = shingles.astype(np.uint32) | np.uint32(1)
        permuted = np.empty_like(values)
        min_values = np.empty((self.size, len(starts)), np.uint32)
        for row, multiplier in zip(
            min_values, self._seeds.astype(np.uint32) | np.uint32(1)
        ):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        minima = np.zeros((len(non_empty), self.size), np.uint64)
        minima[non_empty] = splitmix64(min_values.T + self._seeds)
        return minima

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per set and band, from the untruncated minima. Keys are distinct across bands."""
        return (
            minima.reshape(len(minima), self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def pack(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the minima into 64-bit words."""
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = np.pad(
            minima & np.uint64((1 << self.bits) - 1),
            ((0, 0), (0, -self.size % len(shifts))),
        )
        return np.bitwise_or.reduce(
            low_bits.reshape(len(low_bits), self.signature_words, len(shifts))
            << shifts,
            axis=2,
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of each pair of packed signatures, correcting for random collisions."""
        diff_bits = left ^ right
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> np.uint64(1 << step)
        lsb_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        return self._similarity(
            self.size
            - np.bitwise_count(diff_bits & lsb_mask).sum(axis=-1, dtype=np.int64)
        )

    @cached_property
    def lowest_estimate(self) -> float:
        """Cutoff on the estimate. A pair at the threshold falls below it with probability <= ``screening_risk``."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        tail_prob = 0.0
        for matches in range(self.size + 1):
            tail_prob += (
                math.comb(self.size, matches)
                * match_prob**matches
                * (1 - match_prob) ** (self.size - matches)
            )
            if tail_prob > self.screening_risk:
                break
        return self._similarity(matches - 0.5)

    @cached_property
    def _seeds(self) -> np.ndarray:
        return splitmix64(np.arange(1, self.size + 1, dtype=np.uint64))

    def _similarity(self, matches):
        collision_prob = 2.0**-self.bits
        return (matches / self.size - collision_prob) / (1 - collision_prob)
