"""Token totals by source, language and tokenizer, updated incrementally from signed deltas."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm.tokenizer import ENCODE_BYTES, Tokenizer
from hearthbook.llm.workers import make_text_udf, to_utf8
from hearthbook.sources.published import TableLayout, TableSet
from hearthbook.sources.scratch import materialize, scratch_scope
from hearthbook.sources.tables import read_parquet_dirs

_GROUP_KEYS = ["source", "lang", "tokenizer"]
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)
_ENTRY_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


def count_tokens(docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Return ``doc_id, source, lang, tokenizer, n_tokens`` per row and tokenizer. Null or empty text counts as 0."""
    schema = ", ".join(f"by_{index} long" for index in range(len(tokenizers)))
    count_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: [np.diff(tokenizer.encode(texts)[1]) for tokenizer in tokenizers],
        schema,
        ENCODE_BYTES,
    )
    count_structs = [
        F.struct(
            F.lit(tokenizer.version).alias("tokenizer"),
            F.col(f"counts.by_{index}").alias("n_tokens"),
        )
        for index, tokenizer in enumerate(tokenizers)
    ]
    counts_df = docs.select(
        "doc_id", "source", "lang", count_udf(to_utf8()).alias("counts")
    )
    return counts_df.select(
        "doc_id", "source", "lang", F.inline(F.array(*count_structs))
    )


class TokenLedger:
    """An append-only ledger of signed per-document token counts, with running totals.

    Each batch appends entries that reverse its documents' previous counts and record the new ones, then adds
    the net change to the totals. Entries, totals and the batch ID are published atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def totals(self) -> DataFrame:
        """Return ``source, lang, tokenizer, n_docs, n_tokens`` for each group with at least one document."""
        return self._read(TableSet(self._spark, self._folder), "totals", _TOTALS_SCHEMA)

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch unless ``batch_id`` was already committed, and return whether it was applied.

        ``counts`` (see :func:`count_tokens`) upserts the count, source and language per document and tokenizer.
        ``deletes`` lists the ``doc_id`` values to remove for all tokenizers, and is applied first.

        Counts are deduplicated by document and tokenizer, keeping the largest. Empty batches and deletes of
        unknown documents leave the totals unchanged. A null source or language forms its own group, and a null
        count is treated as 0. Rows with a null ID are always inserted and can never be updated.
        """
        store = TableSet(self._spark, self._folder)
        if (
            "batches" in store
            and not store["batches"].filter(F.col("batch_id") == batch_id).isEmpty()
        ):
            return False
        with scratch_scope():
            empty_df = read_parquet_dirs(self._spark, _ENTRY_SCHEMA)
            upserts_df = (
                empty_df
                if counts is None
                else materialize(_deduplicate_counts(counts), "token-counts")
            )
            changed_keys_df = upserts_df.select("doc_id", "tokenizer")
            if deletes is not None:
                changed_keys_df = changed_keys_df.unionByName(
                    deletes.select("doc_id"), allowMissingColumns=True
                )
            reversals_df = (
                _build_reversal_entries(store["entries"], changed_keys_df)
                if "entries" in store
                else empty_df
            )
            delta_df = store.append(
                "entries",
                reversals_df.unionByName(upserts_df),
                TableLayout(sort_by=["doc_id"]),
            )
        store.replace(
            "totals",
            _sum_entries(
                self._read(store, "totals", _TOTALS_SCHEMA).unionByName(
                    delta_df.drop("doc_id")
                ),
                _GROUP_KEYS,
            ),
        )
        store.append(
            "batches",
            self._spark.range(1, numPartitions=1).select(
                F.lit(batch_id).alias("batch_id")
            ),
        )
        store.publish()
        return True

    def _read(self, store: TableSet, name: str, schema: str) -> DataFrame:
        return store[name] if name in store else read_parquet_dirs(self._spark, schema)


def _deduplicate_counts(counts: DataFrame) -> DataFrame:
    typed_df = counts.select(
        F.col("doc_id").cast("long"),
        *[F.col(name).cast("string") for name in _GROUP_KEYS],
        F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens"),
    )
    # Rows with a null ID are not deduplicated: group them by value and preserve their row count.
    values = F.struct("n_tokens", "source", "lang")
    has_null_id = F.col("doc_id").isNull()
    grouped = typed_df.groupBy(
        "doc_id", "tokenizer", F.when(has_null_id, values).alias("unnamed")
    )
    deduped_df = grouped.agg(
        F.max(values).alias("chosen"),
        F.when(has_null_id, F.count("*")).otherwise(1).alias("n_docs"),
    )
    n_tokens = F.col("chosen.n_tokens") * F.col("n_docs")
    return deduped_df.select(
        "doc_id",
        "chosen.source",
        "chosen.lang",
        "tokenizer",
        "n_docs",
        n_tokens.alias("n_tokens"),
    )


def _build_reversal_entries(entries: DataFrame, changed_keys: DataFrame) -> DataFrame:
    """Return entries that cancel the changed documents' current counts. Only files in their ID range are read."""
    min_id, max_id = changed_keys.agg(F.min("doc_id"), F.max("doc_id")).first()
    tokenizer_matches = F.coalesce(
        F.col("tokenizer") == F.col("touched_tokenizer"),
        F.col("touched_tokenizer").isNull(),
    )
    existing_df = entries.filter(
        F.col("doc_id").between(F.lit(min_id), F.lit(max_id))
    ).join(
        changed_keys.toDF("touched_id", "touched_tokenizer"),
        (F.col("doc_id") == F.col("touched_id")) & tokenizer_matches,
        "semi",
    )
    return _sum_entries(existing_df, ["doc_id", *_GROUP_KEYS]).withColumns(
        {name: -F.col(name) for name in ("n_docs", "n_tokens")}
    )


def _sum_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals_df = entries.groupBy(*keys).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    return totals_df.filter("n_docs != 0")
