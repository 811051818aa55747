"""Run NumPy and Arrow kernels over text columns in chunks of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.columns import ColumnOrName
from gustline.llm.documents import text_or_empty

CHUNK_SIZE = 2**20

Kernel = Callable[[pa.Array], pa.Array]


def map_chunks(kernel: Kernel, values: ColumnOrName, result_type: str) -> Column:
    """Apply `kernel` to a binary or array column in chunks that exceed `CHUNK_SIZE` elements by at most one row."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, _iter_chunks(batch))

    return F.arrow_udf(apply_kernel, result_type)(values)


def map_texts(kernel: Kernel, text: ColumnOrName, result_type: str) -> Column:
    """Apply `kernel` to the UTF-8 bytes of whole texts, treating nulls as empty strings."""
    return map_chunks(kernel, text_or_empty(text).cast("binary"), result_type)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat `values` and `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(get_lengths(lists))


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the length of each list or byte string, with 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def _iter_chunks(batch: pa.Array) -> Iterator[pa.Array]:
    _, starts = np.unique(
        lengths_to_offsets(get_lengths(batch))[:-1] // CHUNK_SIZE, return_index=True
    )
    for start, stop in pairwise([*starts, len(batch)]):
        yield batch[start:stop]
