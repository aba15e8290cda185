"""Passage-level deduplication across the corpus, using sliding sentence spans and word windows."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.characters import (
    CodePointBatch,
    first_occurrence_mask,
    hash_spans,
    splitmix64,
    factorize_per_text,
)
from hearthbook.llm.corpus import (
    attach,
    broadcast_if_small,
    document_key,
    updated_text_fields,
)
from hearthbook.llm.workers import (
    map_batches,
    offsets,
    iter_slices,
    decode_strings,
    make_text_udf,
    to_utf8,
)
from hearthbook.operators.lookup import lookup_join
from hearthbook.sources.scratch import materialize

# A terminator ends a sentence when followed by whitespace, optionally with a closing punctuation mark in between.
# A hard break always ends a sentence.
_SENTENCE_TERMINATORS = [*map(ord, ".!?…")]
_CLOSING_PUNCTUATION = [*map(ord, "\"')]’”»")]
_HARD_BREAKS = [*map(ord, "\n。！？")]

_SPAN_KEY = ["hash_high", "hash_low"]
_SPAN_SCHEMA = "hash_high long, hash_low long, doc long, digest long, first int, stop int, again boolean"
# A window's anchor (minimizer) is the minimum hash over its word n-grams of this length.
# The length affects performance only, not the results.
_ANCHOR_WORDS = 12


@dataclass(frozen=True)
class SpanRule:
    """Size settings for sentence spans and word windows.

    A span starts at every sentence and covers ``sentences`` sentences. It is extended until it has ``min_chars``
    visible characters, since a few short sentences can match by chance. It ends early once it has
    ``enough_chars``, so that duplicates of one or two long sentences are also detected.
    A window starts at every word and covers ``window_words`` words, regardless of sentence boundaries.
    """

    sentences: int = 3
    min_chars: int = 60
    enough_chars: int = 200
    window_words: int = 51


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate sentence spans and word windows, keeping the first occurrence in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the text. Spans and windows are compared by two 64-bit
    hashes of their words, which are sensitive to case and punctuation but ignore whitespace. A sentence ends at
    terminal punctuation or a line break. If a window covers only part of a sentence, the rest is kept.

    Every row is returned with an updated ``text`` (and ``n_chars``), plus ``n_removed_sentences`` (fully removed
    sentences) and ``n_removed_chars``, which overwrite existing columns of the same name. Null, empty and short texts
    are unchanged; an exact duplicate becomes empty. Rows with the same id are not deduplicated against each other,
    and null ids sort last. Empty input produces empty output.
    """

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch, sentences in _read(batches):
            for is_stretch, span_arrays in (
                (False, sentences.spans(rule)),
                (True, sentences.stretches(rule)),
            ):
                yield *_build_span_columns(batch, *span_arrays), np.full(
                    len(span_arrays[0]), is_stretch
                )

    texts = docs.select(*document_key(), to_utf8())
    spans = materialize(
        map_batches(texts, extract_spans, f"{_SPAN_SCHEMA}, is_stretch boolean"),
        "spans",
    )
    first_occurrences = spans.filter(~F.col("again"))
    cuts = _collect_extents_per_text(
        spans.filter("again"),
        _find_duplicate_spans(first_occurrences.filter(~F.col("is_stretch"))),
        *_find_duplicate_windows(texts, first_occurrences.filter("is_stretch"), rule),
    )
    remove_ranges_udf = make_text_udf(
        docs.sparkSession, _remove_word_ranges, "text string, sentences long"
    )

    def build_output_fields(doc_cuts: Column) -> Column:
        # Only send a text to the Python worker if it has ranges to remove.
        result = remove_ranges_udf(
            to_utf8(F.when(doc_cuts.isNotNull(), F.col("text"))), doc_cuts["extents"]
        )
        n_removed_chars = F.when(
            doc_cuts.isNotNull(), F.length("text") - F.length(result["text"])
        ).otherwise(0)
        return F.struct(
            *updated_text_fields(docs, result["text"]),
            result["sentences"].alias("n_removed_sentences"),
            n_removed_chars.cast("long").alias("n_removed_chars"),
        )

    return attach(docs, materialize(cuts, "span-cuts"), build_output_fields)


def _find_duplicate_windows(
    texts: DataFrame, stretches: DataFrame, rule: SpanRule
) -> tuple[DataFrame, DataFrame]:
    """Find windows that occur in an earlier document, returned as whole stretches and as individual windows.

    A stretch is a run of consecutive windows with the same anchor. Identical windows have identical anchors, so a
    duplicate window and its first occurrence are either in identical stretches or in different stretches that share
    an anchor. Only the latter are expanded into individual windows, and only at each stretch's first occurrence.
    """

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch, sentences in _read(batches):
            yield _build_span_columns(
                batch, *sentences.windows(rule, batch["extents"].to_pylist())
            )

    has_distinct_hashes = F.min("hash_low") < F.max("hash_low")
    anchors = stretches.groupBy("hash_high").agg(
        F.count("*").alias("n"), has_distinct_hashes.alias("varied")
    )
    anchors = materialize(anchors.filter("n > 1").drop("n"), "shared-anchors")
    candidates = materialize(
        lookup_join(stretches, anchors, ["hash_high"], spread_by="doc"), "stretches"
    )
    candidates = _join_earliest_doc(candidates, "left")
    unresolved = materialize(
        _collect_extents_per_text(
            candidates.filter("varied AND (earliest IS NULL OR doc = earliest)")
        ),
        "undecided",
    )
    windows = map_batches(
        texts.join(broadcast_if_small(unresolved), ["doc", "digest"]),
        extract_windows,
        _SPAN_SCHEMA,
    )
    return candidates.filter("doc > earliest"), _find_duplicate_spans(
        materialize(windows.filter(~F.col("again")), "windows")
    )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    return _join_earliest_doc(spans, "inner").filter("doc > earliest")


def _join_earliest_doc(spans: DataFrame, how: str) -> DataFrame:
    """Join each span that occurs in multiple documents to the ``earliest`` document containing it."""
    doc_ranges = spans.groupBy(*_SPAN_KEY).agg(
        F.min("doc").alias("earliest"), F.max("doc").alias("latest")
    )
    shared_spans = materialize(
        doc_ranges.filter("earliest < latest").drop("latest"), "shared-spans"
    )
    return lookup_join(spans, shared_spans, _SPAN_KEY, spread_by="doc", how=how)


def _collect_extents_per_text(*span_dfs: DataFrame) -> DataFrame:
    """Aggregate each text's spans into ``extents``, a set of ``[first, stop)`` word ranges."""
    all_spans = reduce(
        DataFrame.union,
        [df.select("doc", "digest", "first", "stop") for df in span_dfs],
    )
    return all_spans.groupBy("doc", "digest").agg(
        F.collect_set(F.array("first", "stop")).alias("extents")
    )


def _read(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, "_Sentences"]]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            yield batch[row_slice], _Sentences(decode_strings(batch["text"][row_slice]))


def _build_span_columns(
    batch: pa.RecordBatch,
    hash_high: np.ndarray,
    hash_low: np.ndarray,
    text_ids: np.ndarray,
    *span_fields: np.ndarray,
) -> tuple:
    return (
        hash_high,
        hash_low,
        batch["doc"].take(text_ids),
        batch["digest"].take(text_ids),
        *span_fields,
    )


class _Sentences:
    """Sentence segmentation of a batch of texts, with each sentence stored as a range of words."""

    def __init__(self, texts: Sequence[str]):
        self.characters = characters = CodePointBatch(texts)
        codes = characters.codes
        is_break = np.isin(codes, _HARD_BREAKS, kind="sort")
        self.words = words = characters.runs(characters.visible() & ~is_break)
        last_chars = codes[words.ends - 1]
        closing_indices = np.flatnonzero(
            np.isin(last_chars, _CLOSING_PUNCTUATION, kind="sort")
        )
        last_chars[closing_indices] = codes[words.ends[closing_indices] - 2]
        is_sentence_start = np.append(
            True, np.isin(last_chars, _SENTENCE_TERMINATORS, kind="sort")
        )
        is_sentence_start[np.searchsorted(words.starts, np.flatnonzero(is_break))] = (
            True
        )
        self.word_bounds = np.flatnonzero(is_sentence_start)
        self.owners = words.owners[self.word_bounds[:-1]]
        self.text_bounds = offsets(characters.per_text(self.owners))
        self.words_before = self.word_bounds[self.text_bounds]

    def spans(self, rule: SpanRule) -> tuple[np.ndarray, ...]:
        """Return the sentence spans in the format of :meth:`_placed`."""
        char_offsets = offsets(self.words.ends - self.words.starts)[self.word_bounds]
        first = np.arange(len(self.owners))
        stop = np.minimum(
            first + rule.sentences,
            np.searchsorted(char_offsets, char_offsets[:-1] + rule.enough_chars),
        )
        stop = np.maximum(
            stop, np.searchsorted(char_offsets, char_offsets[:-1] + rule.min_chars)
        )
        text_end = self.text_bounds[self.owners + 1]
        first = first[stop <= text_end]
        # Short trailing sentences do not start a span, so also emit each text's last span extended to the end.
        last = first[np.diff(self.owners[first], append=-1) != 0]
        last = last[stop[last] < text_end[last]]
        first, stop = np.append(first, last), np.append(stop[first], text_end[last])

        first, stop = self.word_bounds[first], self.word_bounds[stop]
        hash_high, hash_low = (
            hash_spans(hashes, first, stop)
            for hashes in (self._hashes, splitmix64(self._hashes))
        )
        return self._placed(
            hash_high, hash_low, first, stop, self._again(hash_low, first)
        )

    def stretches(self, rule: SpanRule) -> tuple[np.ndarray, ...]:
        """Merge consecutive windows into stretches when they share an anchor and a within-text duplicate flag."""
        anchors, hashes, first = self._windows(rule.window_words)
        is_duplicate = self._again(hashes, first)
        is_boundary = np.ones(len(first) + 1, bool)
        is_boundary[1:-1] = (
            (np.diff(self.words.owners[first]) != 0)
            | (np.diff(anchors) != 0)
            | np.diff(is_duplicate)
        )
        is_start = is_boundary[:-1]
        first, stop = first[is_start], first[is_boundary[1:]] + rule.window_words
        return self._placed(
            anchors[is_start],
            hash_spans(splitmix64(self._hashes), first, stop),
            first,
            stop,
            is_duplicate[is_start],
        )

    def windows(
        self, rule: SpanRule, extents: Sequence[Sequence[Sequence[int]]]
    ) -> tuple[np.ndarray, ...]:
        """Return the individual windows contained in the given word ranges of each text."""
        in_extent = np.zeros(len(self.words.starts), bool)
        for word_offset, word_ranges in zip(self.words_before.tolist(), extents):
            for first, stop in word_ranges:
                in_extent[
                    word_offset + first : word_offset + stop - rule.window_words + 1
                ] = True
        anchors, hashes, first = self._windows(rule.window_words)
        anchors, hashes, first = [
            array[in_extent[first]] for array in (anchors, hashes, first)
        ]
        return self._placed(
            anchors,
            hashes,
            first,
            first + rule.window_words,
            self._again(hashes, first),
        )

    def layout(self, text_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the character offset of each word and the first word index of each sentence in one text."""
        word_start, word_stop = self.words_before[text_id : text_id + 2]
        sentence_starts = self.word_bounds[
            self.text_bounds[text_id] : self.text_bounds[text_id + 1]
        ]
        return (
            self.words.starts[word_start:word_stop] - self.characters.bounds[text_id],
            sentence_starts - word_start,
        )

    @cached_property
    def _hashes(self) -> np.ndarray:
        return hash_spans(self.characters.codes, self.words.starts, self.words.ends)

    def _windows(self, size: int) -> tuple[np.ndarray, ...]:
        """Return the anchor, hash and first word index of every ``size``-word window within a text."""
        ngram_size = min(_ANCHOR_WORDS, size)
        starts = np.arange(len(self._hashes) - ngram_size + 1)
        min_hashes = hash_spans(self._hashes, starts, starts + ngram_size)
        covered = 1
        ngrams_per_window = size - ngram_size + 1
        while step := min(covered, ngrams_per_window - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        first = np.flatnonzero(
            np.arange(len(self._hashes)) + size
            <= self.words_before[self.words.owners + 1]
        )
        return (
            min_hashes[first],
            hash_spans(splitmix64(self._hashes), first, first + size),
            first,
        )

    def _again(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        return ~first_occurrence_mask(
            factorize_per_text(hashes, self.words.owners[first])
        )

    def _placed(
        self,
        hash_high: np.ndarray,
        hash_low: np.ndarray,
        first: np.ndarray,
        stop: np.ndarray,
        is_duplicate: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return each span's two hashes, text index, text-relative word range and within-text duplicate flag."""
        text_ids = self.words.owners[first]
        word_offsets = self.words_before[text_ids]
        return (
            hash_high.view(np.int64),
            hash_low.view(np.int64),
            text_ids,
            first - word_offsets,
            stop - word_offsets,
            is_duplicate,
        )


def _remove_word_ranges(
    encoded: pa.Array, cuts: pa.Array
) -> tuple[list[str | None], list[int]]:
    """Remove the word ranges in ``cuts`` from each text.

    Return the cleaned texts (None where there is nothing to remove) and the counts of fully removed sentences.
    """
    texts = decode_strings(encoded)
    sentences = _Sentences(texts)
    cleaned_texts = [None] * len(texts)
    removed_counts = [0] * len(texts)
    for row, word_ranges in enumerate(cuts.to_pylist()):
        if word_ranges:
            word_starts, sentence_starts = sentences.layout(row)
            char_offsets = np.append(word_starts, len(texts[row]))
            is_removed = np.zeros(len(char_offsets), bool)
            for first, stop in word_ranges:
                is_removed[first:stop] = True
            char_ranges = char_offsets[
                np.flatnonzero(np.diff(is_removed, prepend=False))
            ].reshape(-1, 2)
            cleaned_texts[row] = _remove_text_ranges(texts[row], char_ranges.tolist())
            removed_counts[row] = int(
                np.logical_and.reduceat(is_removed[:-1], sentence_starts).sum()
            )
    return cleaned_texts, removed_counts


def _remove_text_ranges(text: str, char_ranges: Sequence[Sequence[int]]) -> str:
    """Remove character ranges from a text without merging lines or introducing trailing whitespace."""
    segments, position = [], 0
    for start, end in char_ranges:
        segment = text[position:start]
        if end == len(text):
            segment = segment.rstrip()
        elif segment and "\n" in text[start:end] and not segment.endswith("\n"):
            segment = segment.rstrip(" \t").removesuffix("\n") + "\n"
        segments.append(segment)
        position = end
    return "".join([*segments, text[position:]])
