"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 128, and the final block is padded with its last value. All integers are
little-endian. Block layout::

    base        4 bytes       block minimum, subtracted from every value
    width       1 byte        bits per packed value
    exceptions  1 byte        number of values that exceed the bit width
    high_bytes  1 byte        bytes per exception
    packed      16 * width    low bits of each value, least significant first
    positions   exceptions    index of each exception within the block
    highs       exceptions * high_bytes: bits of each exception above the bit width

The byte offset of every block is stored in an index, so blocks can be decoded independently.
"""

import math

import numpy as np

BLOCK_SIZE = 128
_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def encode(values: np.ndarray, percentile: float = 90.0) -> tuple[bytes, np.ndarray]:
    """Encode ``values`` and return the encoded blocks and their byte offsets.

    Each block uses the smallest bit width that fits ``percentile`` percent of its values.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    blocks = (
        np.append(values, values[-1:].repeat(-len(values) % BLOCK_SIZE))
        .astype(np.uint32)
        .reshape(-1, BLOCK_SIZE)
    )
    sorted_blocks = np.sort(blocks, axis=1)
    bases = sorted_blocks[:, 0]
    deltas = blocks - bases[:, None]
    widths = _bit_lengths(
        sorted_blocks[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1] - bases
    )
    high_bytes = (_bit_lengths(sorted_blocks[:, -1] - bases) - widths + 7) // 8
    bitmasks = ((1 << widths) - 1).astype(np.uint32)[:, None]
    block_ids, positions = np.divmod(np.flatnonzero(deltas > bitmasks), BLOCK_SIZE)
    exception_counts = np.bincount(block_ids, minlength=len(blocks))

    sizes = (
        _HEADER_DTYPE.itemsize
        + widths * (BLOCK_SIZE // 8)
        + exception_counts * (1 + high_bytes)
    )
    starts = np.cumsum(sizes) - sizes
    data = np.zeros(sizes.sum(), np.uint8)
    headers = np.rec.fromarrays(
        [bases, widths, exception_counts, high_bytes], dtype=_HEADER_DTYPE
    )
    data[_range_indices(starts, _HEADER_DTYPE.itemsize)] = np.frombuffer(
        headers, np.uint8
    ).reshape(-1, _HEADER_DTYPE.itemsize)
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        packed = _pack(deltas[has_width] & bitmasks[has_width], width)
        data[
            _range_indices(starts[has_width] + _HEADER_DTYPE.itemsize, packed.shape[1])
        ] = packed

    position_offsets, high_offsets = _exception_offsets(
        starts, widths, exception_counts, high_bytes, block_ids
    )
    data[position_offsets] = positions
    high_bits = deltas[block_ids, positions] >> widths[block_ids]
    for byte in range(high_bytes.max(initial=0)):
        has_byte = high_bytes[block_ids] > byte
        data[high_offsets[has_byte] + byte] = high_bits[has_byte] >> 8 * byte & 0xFF
    return data.tobytes(), starts


def decode(encoded: bytes, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets in ``starts``, returning 128 values per block."""
    data = np.frombuffer(encoded, np.uint8)
    starts = np.asarray(starts, np.int64)
    headers = (
        data[_range_indices(starts, _HEADER_DTYPE.itemsize)].ravel().view(_HEADER_DTYPE)
    )
    widths, exception_counts, high_bytes = (
        headers[name].astype(np.int64) for name in ("width", "exceptions", "high_bytes")
    )
    values = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        values[has_width] = _unpack(
            data[
                _range_indices(
                    starts[has_width] + _HEADER_DTYPE.itemsize, width * BLOCK_SIZE // 8
                )
            ],
            width,
        )

    block_ids = np.repeat(np.arange(len(starts)), exception_counts)
    position_offsets, high_offsets = _exception_offsets(
        starts, widths, exception_counts, high_bytes, block_ids
    )
    high_bits = np.zeros(len(block_ids), np.int64)
    for byte in range(high_bytes.max(initial=0)):
        has_byte = high_bytes[block_ids] > byte
        high_bits[has_byte] |= (
            data[high_offsets[has_byte] + byte].astype(np.int64) << 8 * byte
        )
    values[block_ids, data[position_offsets]] |= (
        high_bits << widths[block_ids]
    ).astype(np.uint32)
    values += headers["base"][:, None]
    return values.ravel()


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack every 64 values into ``width`` 64-bit words. A value may straddle two adjacent words."""
    word_index, shift = np.divmod(
        np.arange(BLOCK_SIZE, dtype=np.uint64) * np.uint64(width), np.uint64(64)
    )
    word_index = word_index.astype(np.intp)
    words = np.bitwise_or.reduceat(
        blocks << shift, np.flatnonzero(np.diff(word_index, prepend=-1)), axis=1
    )
    straddling = np.flatnonzero(shift + np.uint64(width) > 64)
    words[:, word_index[straddling] + 1] |= blocks[:, straddling] >> (
        np.uint64(64) - shift[straddling]
    )
    return np.ascontiguousarray(words, "<u8").view(np.uint8)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    """Unpack each value by reading eight bytes from its byte offset, then shifting and masking."""
    byte_index, shift = np.divmod(np.arange(BLOCK_SIZE) * width, 8)
    padded = np.pad(packed, ((0, 0), (0, 8)))
    windows = np.ndarray(packed.shape, "<u8", padded, strides=padded.strides)
    return windows[:, byte_index] >> shift.astype(np.uint64) & np.uint64(
        (1 << width) - 1
    )


def _exception_offsets(
    starts: np.ndarray,
    widths: np.ndarray,
    counts: np.ndarray,
    high_bytes: np.ndarray,
    block_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of each exception's position and high bits."""
    rank = np.arange(len(block_ids)) - (np.cumsum(counts) - counts)[block_ids]
    section_starts = (starts + _HEADER_DTYPE.itemsize + widths * (BLOCK_SIZE // 8))[
        block_ids
    ]
    return (
        section_starts + rank,
        section_starts + counts[block_ids] + rank * high_bytes[block_ids],
    )


def _range_indices(starts: np.ndarray, size: int) -> np.ndarray:
    return starts[:, None] + np.arange(size)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)
