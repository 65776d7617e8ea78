"""Parse exported ride records, each expected to be a single JSON object."""

from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, from_json, get, lit, size, when

from spokewise.functions.fields import integer_from_variant
from spokewise.operators.evaluation import with_columns_no_pushdown
from spokewise.operators.rides import valid_rides
from spokewise.schemas import END, PAIR, START

RECORD_FIELDS = ("rental_id", *PAIR)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = f"_{token_hex(8)}"
_SENTINEL_RECORD_SCHEMA = f"ARRAY<STRUCT<{''.join(f'{name}: VARIANT, ' for name in RECORD_FIELDS)}{_SENTINEL_FIELD}: INT>>"


def parse_exports(exports: DataFrame) -> DataFrame:
    """Extract top-level rental and station ids from ``payload`` and add a ``well_formed`` flag.

    An id is null unless it is a 64-bit JSON integer in a well-formed payload: ``"7"``, ``7.0`` and
    ``true`` are not coerced. For duplicate keys, the last value is used. Other fields are checked
    for syntax but not deserialised.

    Spark's JSON parsers ignore trailing content after the first value. To detect it, the payload
    is wrapped in an array ending in a sentinel, which is the second element only if the payload
    is exactly one value. The sentinel's field name is random, so a payload cannot spoof it.
    """
    wrapped = concat(lit("["), "payload", lit(f',{{"{_SENTINEL_FIELD}":1}}]'))
    parsed = with_columns_no_pushdown(
        exports, _values=from_json(wrapped, _SENTINEL_RECORD_SCHEMA, _STRICT_JSON)
    )
    record = get("_values", 0)
    sentinel = get("_values", 1)[_SENTINEL_FIELD]
    well_formed = record.isNotNull() & sentinel.isNotNull() & (size("_values") == 2)
    ids = {
        name: when(well_formed, integer_from_variant(record[name]))
        for name in RECORD_FIELDS
    }
    return parsed.withColumns({**ids, "well_formed": well_formed}).drop("_values")


def exported_rentals(exports: DataFrame) -> DataFrame:
    """Return the exported records whose rental id and station ids are all integers."""
    return valid_rides(parse_exports(exports)).filter(col("rental_id").isNotNull())


def export_rejection_reason() -> Column:
    """Return the reason the distance report rejects a ``parse_exports`` row, or null if accepted.

    Only payloads with a null id are parsed again, to distinguish missing ids from non-integer ones.
    """
    string_ids = from_json("payload", f"{START} STRING, {END} STRING")
    return (
        when(col(START) != col(END), None)
        .when(col(START) == col(END), "same_station")
        .when(~col("well_formed"), "malformed")
        .when(string_ids[START].isNull() | string_ids[END].isNull(), "null_id")
        .otherwise("non_integer_id")
    )
