"""Helpers for applying vectorized functions to a text column in size-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SLICE_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def sanitize_text(column: str) -> Column:
    """Sanitize text for all operators: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def slice_by_bytes(
    texts: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield contiguous slices of at most ``slice_bytes`` plus one text. Individual texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    slice_starts = np.flatnonzero(np.diff(end_offsets // slice_bytes, prepend=-1))
    for start, count in zip(slice_starts, np.diff(slice_starts, append=len(texts))):
        yield texts.slice(start, count).cast(pa.string())


def map_text_batches(
    df: DataFrame,
    text_column: str,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to a text column and append the columns in ``schema``, replacing any with the same name.

    ``func`` receives a slice of non-null texts and returns one array or list per column. There is no
    shuffle, only the text is sent to Python, and ``func``'s memory use scales with the slice, not the partition.

    Lowers the session's Arrow batch byte limit unless it is already set. Each task holds several
    off-heap copies of a batch, and text data fills batches up to Spark's 64 MB default.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    result_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def compute_batch(texts: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for chunk in slice_by_bytes(texts, slice_bytes):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(func(chunk), arrow_type, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(columns, fields=list(arrow_type)))
        return pa.concat_arrays(results)

    result_names = {name.lower() for name in result_type.names}
    other_cols = (
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in result_names
    )
    # The generator acts as an optimizer barrier, so a downstream filter cannot trigger a second UDF evaluation.
    return df.select(
        *other_cols,
        inline(
            array(arrow_udf(compute_batch, result_type)(sanitize_text(text_column)))
        ),
    )
