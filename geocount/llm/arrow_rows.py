"""Row-wise work on a text column in Arrow batches, beside any other columns.

The columns of a DataFrame travel by position, so extra columns, also ones
named like an operator's own results, never clash with the work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text that one call gets, in bytes; a longer text comes alone.
CALL_BYTES = 4 << 20


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts stay within ``CALL_BYTES`` together."""
    sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + CALL_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def add_columns(
    df: DataFrame,
    inputs: list[str],
    make: Callable[[], Callable[..., list]],
    added: T.StructType,
    keep: list[str],
) -> DataFrame:
    """Columns ``keep`` of ``df`` and the columns ``added``, computed from ``inputs`` (the text column first).

    ``make`` runs once in each task and returns the function that maps Arrow
    arrays of some rows to the added columns (arrays or lists) of these rows.
    """
    return _apply(df, inputs, make, added, keep, whole=False)


def keep_rows(df: DataFrame, inputs: list[str], make: Callable[[], Callable[..., object]]) -> DataFrame:
    """The rows of ``df`` for which the function from ``make`` gives true; all columns stay as they are."""
    return _apply(df, inputs, make, T.StructType(), df.columns, whole=True)


def _apply(df, inputs, make, added, keep, whole):
    kept = [df.schema[c] for c in keep] if not whole else list(df.schema.fields)
    columns = [df[c] for c in keep] if not whole else [F.col(f"`{c}`") for c in df.columns]
    places = [keep.index(c) if c in keep else None for c in inputs]
    sent = list(columns)
    for i, c in enumerate(inputs):
        if places[i] is None:
            places[i] = len(sent)
            sent.append(df[c])
    arrow_types = [_arrow_type(f.dataType) for f in added.fields]
    n_kept = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in text_slices(batch, places[0]):
                made = compute(*(part.column(i) for i in places))
                own = [part.column(i) for i in range(n_kept)]
                if whole:
                    mask = pa.array(made, type=pa.bool_())
                    yield pa.RecordBatch.from_arrays(own, names=names).filter(mask)
                else:
                    new = [a if isinstance(a, pa.Array) else pa.array(a, type=t) for a, t in zip(made, arrow_types)]
                    yield pa.RecordBatch.from_arrays(own + new, names=names)

    fields = [*kept, *added.fields]
    names = [f"c{i}" for i in range(len(fields))]
    schema = T.StructType([T.StructField(n, f.dataType, True) for n, f in zip(names, fields)])
    numbered = df.select(*(c.alias(f"c{i}") for i, c in enumerate(sent)))
    return numbered.mapInArrow(run, schema).toDF(*(f.name for f in fields))


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
