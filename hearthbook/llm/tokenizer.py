"""Encode text to token IDs using a ``tokenizers`` file, with a per-worker cache of encoded words."""

import codecs
import hashlib
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache, lru_cache
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from hearthbook.llm.characters import all_characters
from hearthbook.llm.workers import (
    from_binary,
    offsets,
    iter_slices,
    decode_strings,
    to_binary,
)

TOKEN_DTYPE = np.dtype("<u4")

# Target input size per encode call. Each call looks up a distinct word only once, so batching amortizes the cost.
ENCODE_BYTES = 1 << 20
# Word cache limit. Peak memory is about six times this, including token IDs, the index and the copy made on growth.
REMEMBERED_BYTES = 4 << 20

_AFTER_VISIBLE, _AFTER_LETTER = 1, 2
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level alphabet: printable bytes map to themselves, and the rest to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_SYMBOLS = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
_PROBE_TEXT = (
    "It's  12.5 km, Élan.\nNext:\n\n line\tßo, ΟΔΟΣ. 語 x\u00a0 y?! (z).\r\nend "
)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer that is serialized with each task, so only the driver needs the tokenizer file."""

    name: str
    definition: str = field(repr=False)

    @classmethod
    def from_file(cls, file: str, folder: str | None = None) -> "Tokenizer":
        """Load a tokenizer JSON file. Relative paths resolve against ``folder``, by default ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
        return cls(path.stem, path.read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """The name plus a hash of the definition, so that an edited file is treated as a different tokenizer."""
        return (
            f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, returning a flat array of token IDs and the offsets that delimit each text.

        The IDs match the library's ``encode(text, add_special_tokens=False)``, followed by ``end_id`` if given.
        """
        token_ids, bounds = _get_encoder(self.definition).encode(texts)
        pa.default_memory_pool().release_unused()
        if end_id is None:
            return token_ids, bounds
        return np.insert(token_ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


class _WordEncoder:
    """Splits texts at pre-tokenization boundaries and encodes only the words that are not already cached.

    This is valid for byte-level tokenizers that split words like GPT-2 or drop whitespace. If splitting changes
    the token IDs of a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._library = backend = tokenizers.Tokenizer.from_str(definition)
        backend.no_truncation()
        backend.no_padding()
        lower_ids, upper_ids, spaced_ids = (
            backend.encode(text, add_special_tokens=False).ids
            for text in ("a", "A", " a")
        )
        self._ignores_case = upper_ids == lower_ids
        self._ignores_space = spaced_ids == lower_ids
        self._memory = _WordCache()
        probe = pa.array([_PROBE_TEXT.encode()])
        self._by_word = np.array_equal(
            self._encode_by_word(probe)[0], self._encode_each(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_each(texts)
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = from_binary(texts, np.uint8)
        word_bounds = _find_word_boundaries(data, text_bounds)
        dict_encoded = to_binary(data, word_bounds).dictionary_encode()
        word_token_ids = self._memory.ids_of(dict_encoded.dictionary, self._encode_new)
        token_ids, bounds = from_binary(
            word_token_ids.take(dict_encoded.indices), TOKEN_DTYPE
        )
        return token_ids, bounds[np.searchsorted(word_bounds, text_bounds)]

    def _encode_new(self, utf8_words: pa.Array) -> pa.Array:
        """Encode uncached words. Latin-letter words bypass the normalizer and pre-tokenizer and use the model directly."""
        words = decode_strings(utf8_words)
        model = self._library.model
        latin_matches = list(map(_PLAIN_WORD.fullmatch, words))
        joined = "|".join(compress(words, latin_matches))
        joined = joined.lower() if self._ignores_case else joined
        joined = joined.replace(" ", "") if self._ignores_space else joined
        latin_tokens = map(
            model.tokenize,
            codecs.charmap_decode(joined.encode(), "strict", _BYTE_SYMBOLS)[0].split(
                "|"
            ),
        )
        other_words = [word for word, match in zip(words, latin_matches) if not match]
        other_encodings = iter(
            self._library.encode_batch_fast(other_words, add_special_tokens=False)
        )
        token_ids = [
            (
                [token.id for token in next(latin_tokens)]
                if match
                else next(other_encodings).ids
            )
            for match in latin_matches
        ]
        return to_binary(
            np.fromiter(chain.from_iterable(token_ids), TOKEN_DTYPE),
            offsets(list(map(len, token_ids))),
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids = [
            np.array(
                self._library.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
            )
            for text in decode_strings(texts)
        ]
        return np.concatenate([np.empty(0, TOKEN_DTYPE), *token_ids]), offsets(
            [len(ids) for ids in token_ids]
        )


class _WordCache:
    """Caches token IDs for the first ``REMEMBERED_BYTES`` of distinct words.

    There is no eviction: frequent words appear early, so they are cached before the limit is reached.
    """

    def __init__(self) -> None:
        # Sentinel: the empty word is stored under the maximum hash, which keeps every binary search in bounds.
        self._words = self._ids = pa.array([b""])
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return token IDs for distinct words, encoding cache misses. Words are compared in full to detect collisions."""
        hashes = np.fromiter(
            map(hash, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
        ).view(np.uint64)
        order = np.argsort(hashes)
        slots = np.empty_like(order)
        slots[order] = np.searchsorted(self._hashes, hashes[order])
        rows = self._rows[slots]
        misses = order[
            pc.not_equal(self._words.take(rows), words).to_numpy(zero_copy_only=False)[
                order
            ]
        ]
        rows[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        token_ids = pa.concat_arrays(
            [
                self._ids,
                *[
                    encode(new_words[word_slice])
                    for word_slice in iter_slices(new_words, 1 << 15)
                ],
            ]
        )
        if self._words.nbytes < REMEMBERED_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                token_ids,
            )
            self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
            self._rows = np.insert(self._rows, slots[misses], rows[misses])
        return token_ids.take(rows)


@lru_cache(maxsize=2)
def _get_encoder(definition: str) -> _WordEncoder:
    # Disable the library's parallelism, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _WordEncoder(definition)


def _find_word_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return split offsets: between texts, before whitespace, around a single newline, and between a letter and a period or comma."""
    allowed_after, required_before = _build_boundary_tables()
    candidates = np.flatnonzero(data[2:] <= ord("."))
    flags = (
        allowed_after[data[candidates].astype(np.intp) << 8 | data[1:][candidates]]
        & required_before[data[2:][candidates]]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:][candidates] = flags > 0
    line_starts = np.flatnonzero(data[:-1] == ord("\n")) + 1
    is_boundary[line_starts] |= is_boundary[line_starts - 1] & (
        (data[line_starts] | 0x20) - np.uint8(ord("a")) < 26
    )
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


@cache
def _build_boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of the boundary flags allowed by the two preceding bytes and required by the next byte."""
    allowed = np.full((256, 256), _AFTER_VISIBLE, np.uint8)
    characters = all_characters()
    letter_codes = np.flatnonzero(np.strings.isalpha(characters[:0x500]))
    whitespace_codes = [
        *np.flatnonzero(np.strings.isspace(characters)),
        ord("\N{MONGOLIAN VOWEL SEPARATOR}"),
    ]
    for codes, flags in (
        (letter_codes, _AFTER_VISIBLE | _AFTER_LETTER),
        (whitespace_codes, 0),
    ):
        for code in codes:
            *leading_bytes, last_byte = chr(code).encode()
            allowed[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = (
                flags
            )
    required = np.zeros(256, np.uint8)
    required[list(b" \n")] = _AFTER_VISIBLE
    required[list(b".,")] = _AFTER_LETTER
    return allowed.ravel(), required
