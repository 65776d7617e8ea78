"""Parse raw fields into typed values. Invalid values become null and never fail the job.

Ride ids are validated strictly, while station fields are coerced. Both depend on the column's data
type, so these functions take a DataFrame and a column name. ``VARIANT`` columns are type-checked
per value, and missing columns are treated as null.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    is_variant_null,
    lit,
    schema_of_variant,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    VariantType,
)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_NUMBER_PATTERN = (
    r"(?i)\A *[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity) *\z"
)


def is_missing(df: DataFrame, col_name: str) -> Column:
    """Check whether the field is absent, null or a JSON null."""
    value, data_type = _resolve_field(df, col_name)
    if isinstance(data_type, VariantType):
        return value.isNull() | is_variant_null(value)
    return value.isNull()


def strict_id(df: DataFrame, col_name: str) -> Column:
    """Return the field as a long if it is an integer. ``"7"``, ``7.0`` and ``true`` become null."""
    value, data_type = _resolve_field(df, col_name)
    if isinstance(data_type, IntegralType):
        return value.cast("long")
    if isinstance(data_type, VariantType):
        return integer_from_variant(value)
    return lit(None).cast("long")


def coerce_id(df: DataFrame, col_name: str) -> Column:
    """Coerce the field to a long. Numbers are truncated; strings must be integer literals."""
    return _coerce_field(df, col_name, "long", integer_from_text)


def coerce_coordinate(df: DataFrame, col_name: str) -> Column:
    """Coerce a numeric or string field to a double. Non-finite values are allowed."""
    return _coerce_field(df, col_name, "double", number_from_text)


def integer_from_variant(value: Column) -> Column:
    """Extract a 64-bit integer from a ``VARIANT``, or return null if it holds another type."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def integer_from_text(text: Column) -> Column:
    """Parse ASCII digits with optional sign and space padding: ``' 007'``, but not ``'7.0'``."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def number_from_text(text: Column) -> Column:
    """Parse a decimal number, ``nan`` or infinity, with optional sign and space padding."""
    # A signed NaN is the only string that matches the pattern but fails the cast.
    return when(
        text.rlike(_NUMBER_PATTERN), coalesce(text.try_cast("double"), lit(math.nan))
    )


def _coerce_field(
    df: DataFrame,
    col_name: str,
    target_type: str,
    parse_text: Callable[[Column], Column],
) -> Column:
    value, data_type = _resolve_field(df, col_name)
    if isinstance(data_type, NumericType):
        return value.try_cast(target_type)
    if isinstance(data_type, StringType):
        return parse_text(value)
    if isinstance(data_type, VariantType):
        variant_type = schema_of_variant(value)
        return when(variant_type == "STRING", parse_text(value.cast("string"))).when(
            variant_type != "BOOLEAN", value.try_cast(target_type)
        )
    return lit(None).cast(target_type)


def _resolve_field(df: DataFrame, col_name: str) -> tuple[Column, DataType]:
    if col_name in df.columns:
        return col(col_name), df.schema[col_name].dataType
    return lit(None), NullType()
