"""Test helpers for building small DataFrames and comparing results."""

import re
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokewise import schemas
from spokewise.sql_specs import expand_placeholders

PAIRS_SCHEMA = "start_station_id BIGINT, end_station_id BIGINT"
POINTS_SCHEMA = "id BIGINT, latitude DOUBLE, longitude DOUBLE"

# Two points, and the geodesic distance between them.
P = (51.4994, -0.1245)
Q = (51.5033, -0.1195)
P_TO_Q_KM = 0.555712717996


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def make_df(spark: SparkSession, schema: str, data) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in data
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_rides_df(spark: SparkSession, columns: str, data) -> DataFrame:
    """Create a full-schema rides DataFrame from a column subset, with unique default rental IDs."""
    records = (
        {
            "rental_id": rental_id,
            "loaded_at": at("2024-06-01"),
            **dict(zip(columns.split(), row)),
        }
        for rental_id, row in enumerate(data)
    )
    return make_df(spark, schemas.RIDES, records)


def rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in ascending order, with nulls first and timestamps in UTC."""
    return _to_sorted_tuples(df.toArrow())


def collect_lines(df: DataFrame) -> list[str]:
    return [line for (line,) in rows(df.select("value"))]


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(expand_placeholders(sql)).to_arrow_table()


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    """Return the result of ``query_duckdb`` as sorted tuples, in the same format as ``rows``."""
    return _to_sorted_tuples(query_duckdb(data_dir, sql))


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing floats within tolerance."""
    actual = _cast_timestamps_to_utc(actual)
    expected = _cast_timestamps_to_utc(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null() == expected_col.is_null(), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, tolerance, 1e-10, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan, omitting AQE initial plan nodes."""
    df.collect()
    plan_lines, initial_plan_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is None or depth < initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)


def shuffled_columns(df: DataFrame) -> list[list[str]]:
    """Return the input column names of each shuffle in the plan, earliest shuffle first."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.getvalue()
    )
    return [re.findall(r"(\w+)#", columns) for columns in exchange_inputs]


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    tuples = zip(
        *(column.to_pylist() for column in _cast_timestamps_to_utc(table).columns)
    )
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def _cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        (f.name, utc_type if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))
