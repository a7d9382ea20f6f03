"""Utilities for vectorized processing of Arrow batches in bounded-size chunks."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wearline.llm.rows import column, exclude_columns

CHUNK_SIZE = 1 << 20


def sanitize_utf8(col_name: str) -> Column:
    """Cast a column to string and replace invalid UTF-8 bytes with U+FFFD so Python can decode it."""
    return make_valid_utf8(column(col_name).cast("string"))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[pa.Array], Mapping],
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each chunk of ``input_col`` in an Arrow UDF.

    ``compute`` returns a mapping from column name to values. Existing columns with the same names are replaced.
    Only ``input_col`` is sent from the JVM to Python, and no shuffle is required.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_size):
                values = compute(chunk)
                arrays = [pa.array(values[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        # Workers are reused, so release Arrow's pooled memory to make it available to the next task's Python objects.
        pa.default_memory_pool().release_unused()

    # Wrap the UDF in a generator so it runs once; a plain projection is re-evaluated by every filter on its fields.
    return df.select(
        *map(column, exclude_columns(df.columns, output_schema.names)),
        inline(array(compute_udf(input_col)))
    )


def iter_chunks(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive chunks of at most ``chunk_size`` bytes (for strings) or items (for lists).

    A value that exceeds the limit is yielded unsplit in its own chunk.
    """
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    for chunk_slice in iter_weighted_slices(
        lengths.fill_null(0).to_numpy(), chunk_size
    ):
        yield values[chunk_slice]


def iter_weighted_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices whose weights sum to at most ``max_weight``. An oversized item gets its own slice."""
    prefix_sums = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    prefix_sums,
                    prefix_sums[start] - weights[start] + max_weight,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with each word's index into ``texts``."""
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    return (
        tokens.filter(is_word),
        token_lists.value_parent_indices().filter(is_word).to_numpy(),
    )


def get_string_buffers(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's data buffer and offsets, including the end offset of the last string."""
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data_buffer, np.uint8), offsets


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each ``(start, length)`` pair."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def make_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )
