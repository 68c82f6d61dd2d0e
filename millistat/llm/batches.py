"""Arrow helpers for tasks that work on texts in Python with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

SLICE_BYTES = 4 << 20
#: What a task may remember about words that it has met.
REMEMBERED_BYTES = 48 << 20
#: About what an entry of a dictionary takes besides its characters.
ENTRY_BYTES = 150


def text_slices(batches: Iterable[pa.RecordBatch], text_at: int = 1,
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``limit`` bytes of text; a longer text is a slice by itself."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def texts(column: pa.Array) -> list[str]:
    """The column's values with null as the empty text."""
    return [t or "" for t in column.to_pylist()]


def record_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def add_text_values(docs: DataFrame, text_col: str, new_col: str, prepare: Callable[[], Callable[[str], object]],
                    many: bool = False) -> DataFrame:
    """``docs`` with a column of what a function finds in each text: a number, or a list of ``many``.

    Each task calls ``prepare`` once for its function.  All columns pass
    through; ``new_col`` replaces one of that name.  A null text counts as empty.
    """
    docs = docs.drop(new_col)
    at, names = docs.columns.index(text_col), [*docs.columns, new_col]
    if docs.schema[at].dataType.simpleString() != "string":
        raise TypeError(f"{text_col} must be a column of texts")
    arrow_type = pa.list_(pa.float64()) if many else pa.float64()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = prepare()
        for part in text_slices(batches, at):
            values = pa.array([find(t) for t in texts(part.column(at))], arrow_type)
            yield pa.RecordBatch.from_arrays([*part.columns, values], names=names)

    kind = ArrayType(DoubleType()) if many else DoubleType()
    return docs.mapInArrow(add, StructType([*docs.schema.fields, StructField(new_col, kind)]))
