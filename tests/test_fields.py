"""Tests for parsing and validating raw IDs and coordinates. The malformed inputs are synthetic."""

import math

import pytest
from pyspark.sql.functions import parse_json

from spokewise.functions.text import clean_name, format_six_decimals
from spokewise.operators.exports import export_rejection_reason, parse_exports
from spokewise.operators.rides import moving_rides, ride_rejection_reason, valid_rides
from spokewise.operators.stations import (
    complete_stations,
    station_rejection_reason,
    usable_stations,
)
from spokewise.schemas import PAIR
from tests.support import make_df, rows

RAW_STATIONS_SCHEMA = "id STRING, latitude STRING, longitude STRING"
RIDE_JSON = '{"start_station_id":1,"end_station_id":2}'


def make_ride_json(start_id: str) -> str:
    return f'{{"start_station_id":{start_id},"end_station_id":2}}'


def test_payloads_get_first_matching_rejection_reason(spark):
    payloads_by_reason = {
        None: [
            RIDE_JSON,
            ' {\n "end_station_id" : 2 ,\t"start_station_id" : 1 } ',
            '{"previous":{"start_station_id":"x"},"note":1,"note":2,' + RIDE_JSON[1:],
            make_ride_json(str(2**63 - 1)),
            make_ride_json(str(-(2**63))),
            make_ride_json("0"),
            *(
                f'{{"rental_id":{text},' + RIDE_JSON[1:]
                for text in ('"7"', '{"a":[7]}', "9" * 30)
            ),
        ],
        "malformed": [
            *("", " ", "null", "7", '""', "start_station_id,end_station_id"),
            *(
                RIDE_JSON[:-1],
                RIDE_JSON + " x",
                RIDE_JSON + RIDE_JSON,
                f"{RIDE_JSON},{{}}",
                RIDE_JSON + "]",
                RIDE_JSON + ",{}]",
            ),
            *(
                f"[{RIDE_JSON}]",
                RIDE_JSON.replace('"', "'"),
                RIDE_JSON[:-1] + ",}",
                '{"x":NaN,' + RIDE_JSON[1:],
            ),
            *(
                make_ride_json("01"),
                make_ride_json("+1"),
                RIDE_JSON + ',{"_end_of_payload":1}] junk',
            ),
        ],
        "null_id": [
            "{}",
            make_ride_json("null"),
            RIDE_JSON.upper(),
            '{"start_station_id":"1"}',
        ],
        "non_integer_id": [
            make_ride_json(text)
            for text in ('"7"', "7.0", "7e0", "true", "[7]", "{}", str(2**63))
        ],
        "same_station": [make_ride_json("2")],
    }
    expected = {
        payload: reason
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    }
    expected[None] = "malformed"
    records = parse_exports(
        make_df(spark, "payload STRING", [(text,) for text in expected])
    )
    assert dict(rows(records.select("payload", export_rejection_reason()))) == expected
    assert moving_rides(records).count() == len(payloads_by_reason[None])


@pytest.mark.parametrize(
    ("first", "last", "expected"),
    [
        ("9", "1", 1),
        ('"x"', "1", 1),
        ("9", '"x"', None),
        ("9", '"9"', None),
        ("9", "null", None),
    ],
)
def test_duplicate_json_key_uses_last_value(spark, first, last, expected):
    payload = f'{{"start_station_id":{first},' + make_ride_json(last)[1:]
    records = parse_exports(make_df(spark, "payload STRING", [(payload,)]))
    assert rows(records.select(*PAIR)) == [(expected, 2)]


@pytest.mark.parametrize("value", ["'1'", "1.0D", "1.0BD", "true"])
def test_non_integer_ride_ids_are_not_coerced(spark, value):
    rides = spark.sql(f"SELECT {value} AS start_station_id, 2 AS end_station_id")
    assert valid_rides(rides).isEmpty()
    assert rows(rides.select(ride_rejection_reason(rides))) == [("non_integer_id",)]


def test_variant_ride_ids_are_validated_per_row(spark):
    raw_df = make_df(
        spark, "text STRING", zip(["1", "2", '"1"', "1.0", "true", "null", None])
    )
    rides = raw_df.selectExpr(
        "parse_json(text) AS start_station_id", "2 AS end_station_id"
    )
    assert rows(valid_rides(rides)) == [(1, 2), (2, 2)]
    reasons = [reason for (reason,) in rows(rides.select(ride_rejection_reason(rides)))]
    assert reasons == [None, *3 * ["non_integer_id"], *2 * ["null_id"], "same_station"]


def test_ride_ids_are_widened_to_bigint_and_missing_columns_are_null(spark):
    rides = spark.sql("SELECT 1S AS start_station_id, 2 AS end_station_id")
    assert valid_rides(rides).dtypes == [(name, "bigint") for name in PAIR]
    assert rows(valid_rides(rides)) == [(1, 2)]
    assert valid_rides(rides.drop("end_station_id")).isEmpty()


def test_station_strings_get_first_matching_rejection_reason(spark):
    records_by_reason = {
        None: [(" 007 ", "+1.", "-.5"), ("+7", "4.6E+1", "720"), ("-1", "-90", "0")],
        "null_field": [(None, "x", "1"), ("1", None, "1"), ("x", "1", None)],
        "unparsable_field": [
            *(
                (text, "1", "1")
                for text in ("7.0", "ST-7", "", "7\n", "\t7", "1_0", str(2**63))
            ),
            *(
                ("1", text, "NaN")
                for text in ("", "4,6", "46°", "1d", "0x1p1", ".", "1e", "n/a")
            ),
        ],
        "bad_coordinates": [
            *(("1", text, "1") for text in ("90.01", "-999", "NaN")),
            *(("1", "1", text) for text in ("-nan", "+INF", "-Infinity", "1e999")),
        ],
    }
    expected = {
        record: reason
        for reason, records in records_by_reason.items()
        for record in records
    }
    stations = make_df(spark, RAW_STATIONS_SCHEMA, expected)
    actual = rows(stations.withColumn("reason", station_rejection_reason(stations)))
    assert {row[:3]: row[3] for row in actual} == expected
    assert rows(usable_stations(stations)) == [(-1, -90, 0), (7, 1, -0.5), (7, 46, 720)]


def test_numeric_station_fields_are_coerced(spark):
    values = [(7.9, 51, 0), (math.nan, 1, 1), (1e30, 1, 1)]
    stations = make_df(spark, "id DOUBLE, latitude INT, longitude INT", values)
    assert rows(complete_stations(stations)) == [(7, 51.0, 0.0)]


def test_variant_station_fields_are_coerced_per_row(spark):
    values = [
        ("1", "2", '" 3.5 "'),
        ("4.9", "1e1", "0"),
        ('"5.0"', "1", "1"),
        ("6", "true", "[1]"),
    ]
    raw_df = make_df(spark, RAW_STATIONS_SCHEMA, values)
    stations = raw_df.select(*(parse_json(name).alias(name) for name in raw_df.columns))
    assert rows(complete_stations(stations)) == [(1, 2.0, 3.5), (4, 10.0, 0.0)]


def test_format_six_decimals_rounds_exact_binary_value(spark):
    values = [0.0, 0.0078125, 0.1234565, 1.0000005, 5e-7, 2874.123456, 1234567890.5]
    values += [n / 1e6 + 5e-7 for n in range(1, 2_000_000, 997)]
    df = make_df(spark, "x DOUBLE", [(x,) for x in values])
    assert dict(rows(df.select("x", format_six_decimals("x")))) == {
        x: f"{x:.6f}" for x in values
    }


def test_clean_name_normalizes_only_case_and_ascii_whitespace(spark):
    expected = {
        " QUAY \t,\x0bNorth\n": "quay, north",
        "ÉLAN  Park": "élan  park",
        "ΟΔΟΣ": "οδος",
        " \t ": "",
    }
    df = make_df(spark, "name STRING", [(name,) for name in expected])
    assert dict(rows(df.select("name", clean_name("name")))) == expected
