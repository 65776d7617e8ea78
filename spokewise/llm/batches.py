"""Running Python over a column in Arrow batches, with memory that long texts do not multiply."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def to_utf8_bytes(text: Column | str) -> Column:
    """The bytes of a text; none for null."""
    return coalesce(text, lit("")).cast("binary")


def chunks(rows: Rows) -> Iterator[Rows]:
    """Consecutive slices that each hold at most ``CHUNK_BYTES``, or else a single row."""
    if len(rows) > 1 and rows.nbytes > CHUNK_BYTES:
        yield from chunks(rows[: len(rows) // 2])
        yield from chunks(rows[len(rows) // 2 :])
    elif len(rows):
        yield rows


def map_chunks(
    compute: Callable[[list], list], column: Column | str, returns: str
) -> Column:
    """Turn each chunk of values into as many results. One chunk at a time becomes Python objects.

    A struct comes and goes as a tuple, and an array of numbers as a NumPy array.
    """
    result_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunks(batch):
                yield pa.array(compute(list(_values(chunk))), arrow_type)

    return arrow_udf(apply, result_type)(column)


def map_column(
    compute: Callable[[Any], Any], column: Column | str, returns: str
) -> Column:
    """``map_chunks`` for a function of a single value."""
    return map_chunks(lambda values: list(map(compute, values)), column, returns)


def map_text(compute: Callable[[str], Any], text: Column | str, returns: str) -> Column:
    """``map_column`` for texts. Null comes as the empty text, and broken UTF-8 as U+FFFD."""
    return map_column(
        lambda data: compute(data.decode(errors="replace")),
        to_utf8_bytes(text),
        returns,
    )


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    names = rows.select(struct).schema[0].dataType.names
    return rows.withColumns({name: struct[name] for name in names})


def _values(chunk: pa.Array) -> Iterable:
    if pa.types.is_struct(chunk.type):
        return zip(*map(_values, chunk.flatten()))
    if pa.types.is_list(chunk.type):
        return (row.values.to_numpy() if row.is_valid else None for row in chunk)
    return chunk.to_pylist()
