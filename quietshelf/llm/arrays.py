"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row across the given uint64 columns."""
    state = np.uint64(0)
    for column in columns:
        state = (state ^ column) * _GOLDEN_RATIO_64
        state ^= state >> np.uint64(29)
    return state * _GOLDEN_RATIO_64


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[len(values) > 0, values[1:] != values[:-1]])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    output_offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - output_offsets, lengths) + np.arange(lengths.sum())


def offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert item lengths to cumulative offsets, starting at 0."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def to_binary_array(data: np.ndarray, value_offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and its value offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(value_offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(value_offsets) - 1, buffers)


def flatten_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and value offsets; the inverse of ``to_binary_array``."""
    strings = strings.cast(pa.large_binary())
    _, value_offsets, data = strings.buffers()
    value_offsets = np.frombuffer(
        value_offsets, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data, np.uint8)[value_offsets[0] : value_offsets[-1]],
        value_offsets - value_offsets[0],
    )


def blocks(sizes: np.ndarray, block_size: int) -> Iterator[slice]:
    """Split items into contiguous slices that exceed ``block_size`` by at most one item."""
    starts = run_starts(offsets(sizes)[:-1] // block_size).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def text_blocks(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Split byte strings into ``blocks`` to limit memory use while processing a batch."""
    return blocks(pc.binary_length(texts).to_numpy(), block_bytes)


def release_memory() -> None:
    """Release unused Arrow memory to the OS so idle workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def rowwise_arrow_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to the Python values of each row."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array([func(*row) for row in rows], arrow_type)

    return arrow_udf(apply, return_type)
