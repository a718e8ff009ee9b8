"""Arrow UDF helpers that slice batches by data size rather than row count."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Target slice size, in bytes for strings or elements for lists.
SLICE_SIZE = 2 * 1024 * 1024


def _sizes(values: pa.Array) -> np.ndarray:
    if isinstance(values, pa.StructArray):
        return sum(map(_sizes, values.flatten()))
    if pa.types.is_primitive(values.type):
        return np.ones(len(values), np.int64)
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64)


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    split_points = np.flatnonzero(np.diff(np.cumsum(_sizes(values)) // SLICE_SIZE)) + 1
    for start, stop in pairwise([0, *split_points.tolist(), len(values)]):
        yield values[start:stop]


def map_slices(
    column: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to each slice of ``column``; it must return one ``return_type`` value per row.

    Rows are never split, so an oversized row makes its slice exceed ``SLICE_SIZE``.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _iter_slices(batch))
        # Python workers are reused across tasks, and Arrow's pool would retain the freed memory.
        pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, return_type)(column)


def map_values(column: Column, func: Callable[[Any], Any], return_type: str) -> Column:
    """Apply ``func`` to each Python value using :func:`map_slices`.

    Structs are passed in as dicts and returned as tuples.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return map_slices(
        column,
        lambda chunk: pa.array(map(func, chunk.to_pylist()), arrow_type),
        return_type,
    )


def map_masked_values(
    column: Column,
    mask_func: Callable[[pa.Array], np.ndarray],
    func: Callable[[Any], Any],
    return_type: str,
) -> Column:
    """Like :func:`map_values`, but only for rows ``mask_func`` selects; other rows yield null."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_slice(chunk: pa.Array) -> pa.Array:
        selected = mask_func(chunk)
        results = pa.array(map(func, chunk.filter(selected).to_pylist()), arrow_type)
        return results.take(pa.array(np.cumsum(selected) - 1, mask=~selected))

    return map_slices(column, process_slice, return_type)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
