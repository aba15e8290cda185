"""Benchmark contamination detection in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Among the k-grams in any ``span`` consecutive words, the one with the minimum hash is a fingerprint. Two texts
that share that many consecutive words therefore share a fingerprint at the same position within them, and
extending that seed in both directions finds the exact passage. Everything here uses native Spark expressions.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.corpus import broadcast_if_small, document_key, fits_broadcast
from hearthbook.llm.expressions import let
from hearthbook.operators.lookup import lookup_join
from hearthbook.sources.scratch import materialize

# Digits, lowercase letters and all non-ASCII characters.
_WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"
_DOCUMENT_KEY = ["doc", "digest"]

# Texts are split into chunks, and chunks into rows that each cover several windows.
_WINDOWS_PER_ROW = 6
_ROWS_PER_CHUNK = 40
# A hash's low bits encode its position in the row, so one minimum gives the fingerprint and its leftmost position.
_POSITION_BITS = 8
_HEAD_MARKER = (1 << _POSITION_BITS) - 1


class _Winnowing(NamedTuple):
    """Fingerprinting with k-grams of up to ``gram`` words that detects every shared run of each length in ``spans``."""

    spans: Sequence[int]
    window: int
    gram: int

    def seeds(
        self, texts: DataFrame, words: Column, only_span: Column | None = None
    ) -> DataFrame:
        """Return one row per ``fingerprint``, with its position ``at`` in a ``chunk`` that starts at ``offset``.

        Every text also gets ``n_words`` and one sentinel ``head`` row that matches nothing. Higher-order functions
        are interpreted, so a few windows at a time are unrolled into plain columns, which Spark's codegen compiles.
        """
        stride = _WINDOWS_PER_ROW * _ROWS_PER_CHUNK
        row_start = F.col("first")

        def split_into_chunks(all_words: Column) -> Column:
            def build_chunk(offset: Column) -> Column:
                return F.struct(
                    F.array_size(all_words),
                    offset,
                    F.slice(all_words, offset + 1, stride + self.window - 1),
                )

            return F.transform(
                _strided_offsets(F.array_size(all_words), stride), build_chunk
            )

        df = texts.select(
            "*",
            F.inline(let(words, split_into_chunks)).alias("n_words", "offset", "chunk"),
        )
        df = df.withColumn(
            "first",
            F.explode(
                _strided_offsets(
                    F.least(F.array_size("chunk"), F.lit(stride)), _WINDOWS_PER_ROW
                )
            ),
        )
        word_offsets = range(_WINDOWS_PER_ROW + max(self.spans) - 1)
        df = df.withColumns(
            {
                f"word_{n}": F.xxhash64(F.get("chunk", row_start + n))
                for n in word_offsets
            }
        )
        minima = [F.when(F.col("offset") + row_start == 0, _HEAD_MARKER)]
        for span in self.spans:
            gram_size = min(span, self.gram)
            gram_hashes = {
                f"gram_{span}_{n}": F.xxhash64(
                    *[f"word_{n + step}" for step in range(gram_size)]
                ).bitwiseAND(~_HEAD_MARKER)
                + n
                for n in range(_WINDOWS_PER_ROW + span - gram_size)
            }
            df = df.withColumns(gram_hashes)
            for n in range(_WINDOWS_PER_ROW):
                window_hashes = list(map(F.col, gram_hashes))[
                    n : n + span - gram_size + 1
                ]
                in_bounds = row_start + (n + span) <= F.array_size("chunk")
                min_hash = (
                    F.least(*window_hashes) if span > gram_size else window_hashes[0]
                )
                minima.append(
                    F.when(
                        (
                            in_bounds
                            if only_span is None
                            else in_bounds & (only_span == span)
                        ),
                        min_hash,
                    )
                )

        df = df.withColumn(
            "least", F.explode(F.array_distinct(F.array(*minima)))
        ).dropna(subset="least")
        position = F.col("least").bitwiseAND(_HEAD_MARKER).cast("int")
        # Give head rows hashed keys that no fingerprint can have, since null keys would skew the join onto one task.
        sentinel_key = (
            F.xxhash64(texts.columns[0]).bitwiseOR(1 << 62).bitwiseAND(2**63 - 1)
        )
        fingerprint = F.when(position == _HEAD_MARKER, sentinel_key).otherwise(
            F.shiftright("least", _POSITION_BITS)
        )
        return df.withColumns(
            {
                "head": position == _HEAD_MARKER,
                "fingerprint": fingerprint,
                "at": row_start + position,
            }
        )

    def leads(self) -> Column:
        """Return the seed's offset within each of the item's windows of ``needed`` words that contain it."""
        position = F.col("at")
        match_length = F.col("needed")
        min_lead = F.greatest(position + match_length - F.array_size("chunk"), F.lit(0))
        return F.sequence(
            min_lead,
            F.least(position, match_length - F.least("span", F.lit(self.gram))),
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, spans, contaminated`` for every row.

    A word is a hit if it lies in ``window`` consecutive words that also occur in a benchmark item, or in a full
    match of a shorter item. Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased.
    ``item_ids`` are the matching items' ids as sorted strings; ``spans`` are the 1-based ``first`` and ``last``
    word positions of each run of hits.

    A null or empty document or item has no words; long texts are not truncated. An item with a null id produces
    hits but is not listed, and a duplicate item is listed once. Duplicate rows and rows with a null id are
    processed like any other. Other columns are ignored. An empty benchmark produces no hits.
    """
    screened, hits = _find_benchmark_hits(docs, benchmark, window, gram)
    joined = screened.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).join(hits, _DOCUMENT_KEY, "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    array_cols = [
        F.coalesce(name, F.array()).alias(name) for name in ("item_ids", "spans")
    ]
    count_cols = [F.col("n_words").cast("long"), n_hit.alias("n_hit")]
    return joined.select(
        "doc_id", *count_cols, *array_cols, (n_hit > 0).alias("contaminated")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a hit, leaving the rest unchanged."""
    _, hits = _find_benchmark_hits(docs, benchmark, window, gram)
    hit_keys = broadcast_if_small(hits.select(*_DOCUMENT_KEY))
    doc, digest = document_key()
    return docs.join(
        hit_keys, (doc == hit_keys["doc"]) & (digest == hit_keys["digest"]), "anti"
    )


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return every distinct document with its word and copy counts, and the hits of the contaminated ones."""
    if not 1 <= gram <= window < _HEAD_MARKER - _WINDOWS_PER_ROW:
        raise ValueError(
            f"gram must be from 1 to window, and window below {_HEAD_MARKER - _WINDOWS_PER_ROW}"
        )
    items = benchmark.select(
        F.col("item_id").cast("string"), _words().alias("words")
    ).filter(F.array_size("words") > 0)
    match_length = F.least(F.array_size("words"), F.lit(window))
    # Items shorter than the window need a smaller span; rounding down to a power of two limits the distinct spans.
    span = (
        F.when(match_length == window, window)
        .otherwise(F.pow(2, F.length(F.bin(match_length)) - 1))
        .cast("int")
    )
    items = materialize(
        items.withColumns({"needed": match_length, "span": span}), "items"
    )
    spans = sorted(row.span for row in items.select("span").distinct().collect())
    winnowing = _Winnowing(spans or [window], window, gram)

    item_seeds = winnowing.seeds(items, F.col("words"), F.col("span")).filter(
        ~F.col("head")
    )
    passages = _extend_seeds(
        item_seeds.withColumn("lead", F.explode(winnowing.leads()))
    )
    passages = materialize(
        passages.select("fingerprint", "lead", "needed", "passage", "item_id"),
        "passages",
    )
    fingerprint_index = passages.groupBy("fingerprint").agg(
        F.collect_set(F.struct("lead", "needed")).alias("reaches")
    )
    fingerprint_index = materialize(fingerprint_index, "fingerprints")

    # Screen on fingerprints alone first, so that only documents with a match carry their words into later stages.
    texts = docs.select("doc_id", *document_key(), "text")
    known_fingerprints = fingerprint_index.select(
        "fingerprint", F.lit(True).alias("known")
    )
    doc_seeds = _join_on_fingerprint(
        winnowing.seeds(texts, _words()), known_fingerprints, "left"
    ).filter("head OR known")
    count_aggs = [F.count_if("head").alias("copies"), F.count("known").alias("shared")]
    screened = materialize(
        doc_seeds.groupBy("doc_id", *_DOCUMENT_KEY, "n_words").agg(*count_aggs),
        "screened",
    )

    candidate_docs = texts.join(
        broadcast_if_small(screened.filter("shared > 0").select(*_DOCUMENT_KEY)),
        _DOCUMENT_KEY,
        "semi",
    )
    seed_hits = _join_on_fingerprint(
        winnowing.seeds(candidate_docs, _words()), fingerprint_index, "inner"
    )
    candidates = _extend_seeds(seed_hits.select("*", F.inline("reaches"))).select(
        *_DOCUMENT_KEY, "first", "passage"
    )
    return screened, materialize(
        _verify_hits(materialize(candidates, "extended"), passages), "hits"
    )


def _join_on_fingerprint(seeds: DataFrame, table: DataFrame, how: str) -> DataFrame:
    """Join to a materialized table with one row per fingerprint, salting hot keys if it is too large to broadcast."""
    if fits_broadcast(table):
        return seeds.join(F.broadcast(table), "fingerprint", how)
    return lookup_join(seeds, table, ["fingerprint"], spread_by="doc", how=how)


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Add the ``passage`` of ``needed`` words starting ``lead`` words before each seed, and its ``first`` position.

    Every window is fully contained in some chunk, so no match is lost when a chunk boundary shifts or truncates
    a passage.
    """
    start = F.greatest(F.col("at") - F.col("lead"), F.lit(0)) + 1
    passage = F.array_join(F.slice("chunk", start, F.col("needed")), " ")
    return seeds.withColumns({"first": F.col("offset") + start, "passage": passage})


def _verify_hits(candidates: DataFrame, passages: DataFrame) -> DataFrame:
    """Keep the candidates that exactly match a benchmark passage, and merge overlapping or adjacent ones.

    The join key is the full passage, so a phrase that many documents and many items use in different contexts
    does not cause a join explosion.
    """
    item_passages = passages.select("passage", "needed", "item_id")
    matches = lookup_join(candidates, item_passages, ["passage"], spread_by="doc")
    matches = matches.withColumn("last", F.col("first") + F.col("needed") - 1)
    doc_hits = matches.groupBy(*_DOCUMENT_KEY).agg(
        F.sort_array(
            F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))
        ).alias("hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    span_starts = F.array_except("hit", F.transform("hit", lambda pos: pos + 1))
    span_ends = F.array_except("hit", F.transform("hit", lambda pos: pos - 1))
    spans = F.zip_with(
        span_starts,
        span_ends,
        lambda first, last: F.struct(first.alias("first"), last.alias("last")),
    )
    return doc_hits.select(
        *_DOCUMENT_KEY,
        F.array_size("hit").alias("n_hit"),
        "item_ids",
        spans.alias("spans"),
    )


def _strided_offsets(count: Column, step: int) -> Column:
    """Return the multiples of ``step`` below ``count``, always including 0."""
    return F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0)), F.lit(step))


def _words() -> Column:
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)
