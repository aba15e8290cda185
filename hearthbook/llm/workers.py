"""Helpers for running NumPy code over texts in Spark tasks, in slices of bounded size."""

import ctypes
import io
import sys
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthbook.sources.files import Location
from hearthbook.sources.scratch import scratch_folder

# A task's working memory scales with the slice size or its longest text, whichever is larger.
SLICE_BYTES = 1 << 17
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "hearthbook-workers.zip"
_archive_lock = threading.Lock()


def to_utf8(text: Column | str = "text") -> Column:
    """Cast a text column to the UTF-8 bytes these helpers expect, replacing null with an empty value."""
    return F.coalesce(text, F.lit("")).cast("binary").alias("text")


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns one struct per text.

    ``func`` takes an Arrow array of :func:`to_utf8` texts, plus one array per additional UDF argument, and returns
    one sequence per field of ``schema``.
    """
    _prepare_session(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_slices(*columns: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(
                func(*[column[row_slice] for column in columns]), arrow_schema
            ).to_struct_array()
            for row_slice in iter_slices(columns[0], slice_bytes)
        ]
        _release_memory()
        return pa.concat_arrays(results)

    return F.arrow_udf(process_slices, spark_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields one sequence per field of ``schema``."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_batches, spark_schema)


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``size`` bytes each, without splitting any text."""
    return stretches(pc.binary_length(texts).to_numpy(), size)


def stretches(lengths: np.ndarray, size: int) -> Iterator[slice]:
    """Group consecutive items into slices in which every item starts within ``size`` of the first."""
    item_offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    slice_starts = np.flatnonzero(np.diff(item_offsets // size, prepend=-1)).tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(lengths)])


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode :func:`to_utf8` texts, substituting replacement characters for invalid UTF-8."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into its values and the offsets that delimit each list."""
    bounds = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), bounds - bounds[0]


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array by splitting ``values`` at ``bounds``."""
    offsets_buffer = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def from_binary(
    array: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return an Arrow binary array's data as a flat ``dtype`` array, with the offsets that delimit each value."""
    _, offsets_buffer, data_buffer = array.buffers()
    bounds = np.frombuffer(
        offsets_buffer, np.int32, len(array) + 1, 4 * array.offset
    ).astype(np.int64)
    values = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]].view(
        dtype
    )
    return values, (bounds - bounds[0]) // values.itemsize


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _release_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks and would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and distribute this package to the executors.

    Batches are kept small because they are held off-heap twice, in the JVM and in Python.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG, str(BATCH_BYTES))
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package as a zip so executors can import it without installing it, unless it is already an archive."""
    package_dir = Path(__file__).parents[1]
    with _archive_lock:
        if not package_dir.is_dir() or any(
            file.endswith(_ARCHIVE_NAME) for file in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        archive_path = (
            Location(spark, scratch_folder(spark, "library", scoped=False))
            / _ARCHIVE_NAME
        )
        archive_path.create(buffer.getvalue())
        spark.sparkContext.addPyFile(str(archive_path))
