"""Pack documents into training sequences with balanced attention cost."""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.tokenizer import ENCODE_BYTES, TOKEN_DTYPE, Tokenizer
from hearthbook.llm.workers import map_batches, offsets, iter_slices, to_binary, to_utf8

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "sequence_cost double, token_ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing parameters.

    A piece of ``n`` tokens that attends only to itself costs ``linear * n + quadratic * n * n``. The default ratio
    models a transformer with hidden size d = 1,024: 24 * d^2 operations per token and 4 * d per token pair.
    ``shortest_cut`` is the smallest gap that a document may be split to fill. ``pool_tokens`` is the approximate
    number of tokens balanced together, which bounds memory use per task.
    """

    capacity: int = 1024
    linear: float = 1.0
    quadratic: float = 1 / 6144
    shortest_cut: int = 16
    pool_tokens: int = 2_000_000

    def __post_init__(self) -> None:
        if min(self.capacity, self.shortest_cut) < 1:
            raise ValueError("capacity and shortest_cut must be at least 1")

    def cost(self, length):
        return length * (self.linear + self.quadratic * length)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize documents and assign every token to exactly one sequence. Returns one row per document piece.

    ``start``, ``length`` and ``doc_tokens`` locate a piece in its document; ``sequence_id`` and ``offset`` locate it
    in its sequence. ``token_ids`` holds little-endian unsigned 32-bit integers, and ``ids_crc32`` is their checksum.

    Each partition is packed independently, so there is no shuffle; repartition first to mix sources. Sequence ids
    are unique but not consecutive, and task retries produce the same sequences. A null or empty text is encoded as
    just ``end_id``, a long text spans several sequences, and ties in length are broken by document id. Duplicate
    rows and rows with a null id are packed like any other. Empty input returns an empty DataFrame.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        n_sequences = 0
        for partition_id, doc_ids, tokens, doc_lengths in _iter_token_pools(
            batches, tokenizer, end_id, config.pool_tokens
        ):
            doc_idx, start, length, seq_idx, offset = assign_pieces(
                doc_lengths.tolist(), config
            ).T
            costs = np.bincount(seq_idx, config.cost(length))
            sequence_ids = (partition_id << 32) + n_sequences + seq_idx
            token_ids = to_binary(tokens, offsets(length))
            yield doc_ids.take(doc_idx), start, length, doc_lengths[
                doc_idx
            ], sequence_ids, offset, costs[seq_idx], token_ids
            n_sequences += len(costs)

    sorted_docs = docs.select(
        F.col("doc_id").cast("long"), to_utf8()
    ).sortWithinPartitions("doc_id", "text")
    pieces = map_batches(
        sorted_docs.withColumn("partition", F.spark_partition_id()),
        pack_partition,
        _PIECES_SCHEMA,
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = PackingConfig.capacity
) -> DataFrame:
    """Return one row per sequence, with padded ``token_ids`` and the piece ``lengths`` for its attention mask."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    concatenated = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        capacity * TOKEN_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        padded.alias("token_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def assign_pieces(lengths: Sequence[int], config: PackingConfig) -> np.ndarray:
    """Bin-pack documents and return (document, start, length, sequence, offset) rows, sorted by document and start.

    Each document is first split into as many full sequences as possible. The remainders are assigned, longest
    first, to the lowest-cost sequence with enough space. A piece that fits in no sequence is split to fill the
    largest gap, or starts a new sequence if that gap is smaller than ``shortest_cut``.
    """
    capacity = config.capacity
    full_pieces = [
        (doc_idx, start)
        for doc_idx, n in enumerate(lengths)
        for start in range(0, n - capacity + 1, capacity)
    ]
    assignments = [
        (doc_idx, start, capacity, seq_idx, 0)
        for seq_idx, (doc_idx, start) in enumerate(full_pieces)
    ]
    pending = [
        (-(n % capacity), doc_idx, n - n % capacity)
        for doc_idx, n in enumerate(lengths)
        if n % capacity
    ]
    heapq.heapify(pending)

    # Piece lengths never increase, so a sequence stays in `space_heap` until pieces fit, then moves to `cost_heap`.
    n_sequences = -(-sum(lengths) // capacity)
    cost_heap = [
        (0.0, seq_idx, capacity) for seq_idx in range(len(full_pieces), n_sequences)
    ]
    space_heap: list[tuple[int, float, int]] = []
    while pending:
        neg_length, doc_idx, start = heapq.heappop(pending)
        length = -neg_length
        if (
            not cost_heap
            and space_heap
            and config.shortest_cut <= (gap := -space_heap[0][0]) < length
        ):
            heapq.heappush(pending, (gap - length, doc_idx, start + gap))
            _, cost, seq_idx = heapq.heappop(space_heap)
            free_space = length = gap
        else:
            while space_heap and -space_heap[0][0] >= length:
                neg_free_space, cost, seq_idx = heapq.heappop(space_heap)
                heapq.heappush(cost_heap, (cost, seq_idx, -neg_free_space))
            if not cost_heap:
                cost_heap.append((0.0, n_sequences, capacity))
                n_sequences += 1
            cost, seq_idx, free_space = heapq.heappop(cost_heap)
        assignments.append((doc_idx, start, length, seq_idx, capacity - free_space))
        if free_space > length:
            heapq.heappush(
                space_heap, (length - free_space, cost + config.cost(length), seq_idx)
            )
    return np.array(sorted(assignments), np.int64).reshape(-1, 5)


def _iter_token_pools(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    end_id: int,
    pool_tokens: int,
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize batches and yield (partition id, document ids, token ids, document lengths) for each pool.

    Every pool has at least ``pool_tokens`` tokens, except possibly the last.
    """
    buffer = []

    def flush() -> tuple[int, pa.Array, np.ndarray, np.ndarray]:
        partition_ids, doc_ids, token_ids, lengths = zip(*buffer)
        buffer.clear()
        return (
            partition_ids[0],
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids),
            np.concatenate(lengths),
        )

    for batch in batches:
        for chunk in iter_slices(batch["text"], min(ENCODE_BYTES, 4 * pool_tokens)):
            token_ids, bounds = tokenizer.encode(batch["text"][chunk], end_id)
            buffer.append(
                (
                    batch["partition"][0].as_py(),
                    batch["doc_id"][chunk],
                    token_ids,
                    np.diff(bounds),
                )
            )
            if sum(len(token_ids) for _, _, token_ids, _ in buffer) >= pool_tokens:
                yield flush()
    if buffer:
        yield flush()
