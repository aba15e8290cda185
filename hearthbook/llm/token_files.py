"""Store a corpus as one compressed token ID stream, with random access by document or token position.

``segments/`` holds the stream in order. Each segment contains whole documents: their IDs and lengths, their tokens
as :mod:`~hearthbook.llm.pfor` blocks, and an index of block offsets. Uncompressed Parquet is only a container, so
that Spark commits the files safely on any file system. ``shards/`` records each file's start offset in the stream
and is written last.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthbook.llm import pfor
from hearthbook.llm.tokenizer import ENCODE_BYTES, Tokenizer
from hearthbook.llm.workers import (
    map_batches,
    offsets,
    iter_slices,
    stretches,
    to_binary,
    to_utf8,
)

SEGMENT_TOKENS = 1 << 16

_BOUNDARY_BYTES = 64
_SEGMENT_SCHEMA = (
    "shard int, shard_offset long, n_tokens long, first_doc_id long, last_doc_id long, "
    "doc_ids array<long>, doc_lengths array<long>, block_starts array<long>, blocks binary"
)
_SHARD_SCHEMA = "shard int, shard_start long"
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "4",
}


def write_token_files(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    folder: str,
    percentile: float = 90.0,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Write each document's token IDs followed by ``end_id``, in ascending ``doc_id`` order.

    Existing files are never overwritten. Null or empty text produces only ``end_id``, and long documents are not
    split across segments. Rows with a null ID come first; rows with duplicate IDs are all written, ordered by
    text. Empty input produces an empty stream.
    """

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        shard_offset = 0
        for batch in batches:
            shard = batch["shard"][0].as_py()
            for row_slice in iter_slices(batch["text"], ENCODE_BYTES):
                token_ids, bounds = tokenizer.encode(batch["text"][row_slice], end_id)
                doc_ids = batch["doc_id"][row_slice].to_pylist()
                lengths = np.diff(bounds)
                segments = []
                for doc_slice in stretches(lengths, segment_tokens):
                    tokens = token_ids[bounds[doc_slice.start] : bounds[doc_slice.stop]]
                    segment_doc_ids = doc_ids[doc_slice]
                    blocks, block_starts = pfor.encode(tokens, percentile)
                    metadata = (
                        shard,
                        shard_offset,
                        len(tokens),
                        segment_doc_ids[0],
                        segment_doc_ids[-1],
                    )
                    segments.append(
                        (
                            *metadata,
                            segment_doc_ids,
                            lengths[doc_slice],
                            block_starts,
                            blocks,
                        )
                    )
                    shard_offset += len(tokens)
                yield list(zip(*segments))

    texts_df = docs.select(F.col("doc_id").cast("long"), to_utf8())
    # The text prefix lets duplicate or null IDs span partitions. A short prefix keeps the sampled range bounds small.
    partitioned_df = texts_df.repartitionByRange(
        "doc_id", F.substring("text", 1, _BOUNDARY_BYTES)
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    segments_df = map_batches(
        sorted_df.withColumn("shard", F.spark_partition_id()),
        encode_shard,
        _SEGMENT_SCHEMA,
    )
    segments_df.write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/segments")

    # The unpartitioned window is safe because its input has only one row per file.
    written_df = docs.sparkSession.read.schema(_SEGMENT_SCHEMA).parquet(
        f"{folder}/segments"
    )
    shard_sizes_df = written_df.groupBy("shard").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_sizes_df.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{folder}/shards"
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: range | None = None
) -> DataFrame:
    """Return ``doc_id, start, n_tokens, token_ids`` for all documents, or for a range of document IDs.

    Segments outside the range are skipped. ``start`` is the document's token offset in the stream.
    ``token_ids`` are little-endian unsigned 32-bit integers.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for start, segment_doc_ids, lengths, block_starts, blocks in zip(
                *batch.columns
            ):
                bounds = offsets(lengths.values.to_numpy())
                token_ids = pfor.decode(
                    blocks.as_buffer(), block_starts.values.to_numpy()
                )
                yield segment_doc_ids.values, start.as_py() + bounds[
                    :-1
                ], lengths.values, to_binary(token_ids, bounds)

    segments_df = _read_segments(spark, folder)
    doc_filter = F.lit(True)
    if doc_ids is not None:
        starts_before_stop = F.col("first_doc_id").isNull() | (
            F.col("first_doc_id") < doc_ids.stop
        )
        segments_df = segments_df.filter(
            starts_before_stop & (F.col("last_doc_id") >= doc_ids.start)
        )
        doc_filter = F.col("doc_id").between(doc_ids.start, doc_ids.stop - 1)
    segments_df = segments_df.select(
        "start", "doc_ids", "doc_lengths", "block_starts", "blocks"
    )
    docs_df = map_batches(
        segments_df,
        decode_documents,
        "doc_id long, start long, n_tokens long, token_ids binary",
    )
    return docs_df.filter(doc_filter)


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Return the tokens at positions ``[start, stop)`` as one ``start, token_ids`` row per overlapping segment.

    Only the blocks containing these positions are decoded.
    """

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for segment in batch.to_pylist():
                local_start = max(start - segment["start"], 0)
                local_stop = min(stop - segment["start"], segment["n_tokens"])
                block_starts = segment["block_starts"][
                    local_start // pfor.BLOCK_SIZE : (local_stop - 1) // pfor.BLOCK_SIZE
                    + 1
                ]
                token_ids = pfor.decode(segment["blocks"], block_starts)[
                    local_start % pfor.BLOCK_SIZE :
                ][: local_stop - local_start]
                yield [segment["start"] + local_start], [token_ids.tobytes()]

    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    segments_df = (
        _read_segments(spark, folder)
        .filter(overlaps)
        .select("start", "n_tokens", "block_starts", "blocks")
    )
    return map_batches(segments_df, decode_range, "start long, token_ids binary")


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Read the segments and add their ``start`` offset in the stream. The broadcast table has one row per file."""
    shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    segments_df = (
        spark.read.schema(_SEGMENT_SCHEMA)
        .parquet(f"{folder}/segments")
        .join(F.broadcast(shards_df), "shard")
    )
    return segments_df.withColumn("start", F.col("shard_start") + F.col("shard_offset"))
