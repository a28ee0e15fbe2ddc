"""Helpers for deriving columns from a text column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earlytally.llm.arrays import slices_by_weight

# Intermediate arrays use tens of bytes per byte of text. This batch size keeps them small and CPU cache-friendly.
_BATCH_BYTES = 2**19
_ROW_BYTES = 16


def estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    """Estimate each row's size in bytes, including a fixed overhead so that empty and null texts still count."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES


def text_slices(texts: pa.Array, limit: int = _BATCH_BYTES) -> Iterator[slice]:
    """Split `texts` on row boundaries into consecutive slices of at most `limit` bytes plus one text."""
    return slices_by_weight(estimate_row_bytes(texts), limit)


def with_batch_columns(
    df: DataFrame,
    text_col: str,
    result_ddl: str,
    compute: Callable[[pa.Array], Sequence],
    *extra_cols: str,
) -> DataFrame:
    """Add the columns declared in `result_ddl` to `df` by calling `compute` on each batch of `text_col`.

    Any `extra_cols` are passed to `compute` after the texts. As with `withColumns`, a new column replaces one of the
    same name. There is no shuffle or join, so every row gets its own result regardless of its keys.
    """
    fields = StructType.fromDDL(result_ddl)
    arrow_types = to_arrow_schema(fields).types
    names = [name.lower() for name in df.columns]
    input_indices = [names.index(name.lower()) for name in (text_col, *extra_cols)]
    passthrough_indices = [
        i for i, name in enumerate(names) if name not in fields.names
    ]
    placeholders = [f"c{i}" for i in range(len(passthrough_indices) + len(fields))]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch[input_indices[0]]):
                chunk = batch[row_slice]
                results = compute(*(chunk[i] for i in input_indices))
                results = [
                    pa.array(result, dtype)
                    for result, dtype in zip(results, arrow_types, strict=True)
                ]
                yield pa.record_batch(
                    [*chunk.select(passthrough_indices).columns, *results], placeholders
                )

    schema = StructType([*(df.schema[i] for i in passthrough_indices), *fields])
    return df.toDF(*(f"c{i}" for i in range(len(names)))).mapInArrow(
        process_batches, schema
    )
