"""Small synthetic input tables that consist mostly of edge cases.

Values are sampled from short lists to produce many ties, duplicates and boundary values. Station,
bike and rental IDs are skewed, each with one hot key in about a third of the rows. Malformed
strings are intentional.
"""

import json
import math
import random
from datetime import timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at

LONG = pa.int64()
DOUBLE = pa.float64()
TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")
LARGEST, SMALLEST = 2**63 - 1, -(2**63)

LOCAL_STATIONS = [
    (n, 46.3 + 0.0031 * (n % 4), -0.008 + 0.0043 * (n // 4)) for n in range(-1, 14)
]
REMOTE_STATIONS = [
    (20, 10.0, 179.9991),
    (21, 10.001, -179.9987),
    (22, 10.002, 180.0),
    (23, 89.9993, 12.0),
    (24, 89.9985, -171.0),
    (25, 0.0, 0.0),
    (26, 46.3052, 360.0019),
    (LARGEST, -46.3, 179.992),
    (SMALLEST, 46.3011, -719.9931),
]
DIRTY_STATIONS = [
    (1, 46.4, 0.1),
    (2, math.nan, 0.0),
    LOCAL_STATIONS[4],
    (14, *LOCAL_STATIONS[6][1:]),
    (30, 95.0, 0.0),
    (31, 46.3, math.inf),
    (32, None, 0.0),
    (33, 46.3066, 0.0007),
    (None, 46.3, 0.0),
]
RIDE_STATION_IDS = [row[0] for row in 3 * LOCAL_STATIONS + REMOTE_STATIONS] + [
    14,
    30,
    31,
    32,
    99,
    None,
    None,
]
NAMES = [
    "Quay, North",
    " QUAY ,\tnorth ",
    "Élan Park",
    "élan park",
    "",
    " ",
    '"Mill"',
    None,
]

DAYS = [
    "2023-12-31",
    "2024-01-01",
    "2024-01-08",
    "2024-02-29",
    "2024-03-01",
    "2024-03-24",
]
RARE_DAYS = ["1969-12-31", "1970-01-01", "2024-07-15"]
MICROSECOND = timedelta(microseconds=1)

BAD_IDS = [
    '"7"',
    "7.0",
    "7e0",
    "true",
    "null",
    "[7]",
    '{"id":7}',
    str(2**63),
    str(10**30),
]
BAD_PAYLOADS = [None, "", " ", "null", "7", "{}", "rental_id,start_station_id"]
BAD_FEED_IDS = ["7.0", "ST-7", "", None, "\t7", "7\n", "٧", str(2**63), '"7"']
BAD_COORDINATES = [
    "46,3",
    "46.3°",
    "n/a",
    "NaN",
    "-inf",
    "1e999",
    "",
    None,
    "4.6d",
    "46.3\r\n",
]


def write(output_dir: Path, empty: bool = False, seed: int = 7) -> str:
    draw = random.Random(seed)
    builders = (
        rides,
        stations,
        ride_exports,
        station_feed,
        gps_trips,
        street_nodes,
        street_links,
    )
    for builder in builders:
        table = builder(draw)
        table = table.slice(0, 0) if empty else table
        pq.write_table(table, output_dir / f"{builder.__name__}.parquet")
    return str(output_dir)


def rides(draw: random.Random) -> pa.Table:
    records = []
    for _ in range(1_500):
        start_time = _random_timestamp(draw)
        seconds = draw.choice(
            [-60, 0, 59, 60, 600, 900, 1_800, 3_600, 7_200, 86_400, 86_401]
        )
        load_delay = draw.choice(
            [timedelta(hours=2), timedelta(hours=2) + MICROSECOND, timedelta(7)]
        )
        records.append(
            (
                _skewed_value(draw, 5, draw.randrange(900)),
                _skewed_value(draw, 3, draw.choice(RIDE_STATION_IDS)),
                draw.choice(RIDE_STATION_IDS),
                draw.choice(NAMES),
                draw.choice(NAMES),
                _maybe_null(draw, start_time),
                _maybe_null(draw, start_time + timedelta(seconds=seconds)),
                draw.choice(
                    8 * [seconds]
                    + [seconds + 60, seconds + 61, None, LARGEST, SMALLEST]
                ),
                _skewed_value(draw, 1, _maybe_null(draw, draw.randrange(12))),
                draw.choice(
                    [
                        "classic",
                        "Classic ",
                        " ELECTRIC",
                        "",
                        " ",
                        "unknown",
                        "ALL",
                        None,
                    ]
                ),
                start_time + load_delay,
            )
        )
    # Add versions with the same arrival time and stations to exercise the tie-breaker columns.
    records += [
        (*r[:3], *draw.choice(records)[3:10], r[10]) for r in records[:150]
    ] + records[:30]
    return _to_arrow_table(
        records,
        rental_id=LONG,
        start_station_id=LONG,
        end_station_id=LONG,
        start_station_name=TEXT,
        end_station_name=TEXT,
        start_date=TIME,
        end_date=TIME,
        duration=LONG,
        bike_id=LONG,
        bike_model=TEXT,
        loaded_at=TIME,
    )


def stations(draw: random.Random) -> pa.Table:
    dates = cycle([None, *(at(day).date() for day in DAYS)])
    all_stations = LOCAL_STATIONS + REMOTE_STATIONS + DIRTY_STATIONS
    return _to_arrow_table(
        [
            (*row, draw.choice(NAMES), 20, next(dates), next(dates))
            for row in all_stations
        ],
        id=LONG,
        latitude=DOUBLE,
        longitude=DOUBLE,
        station_name=TEXT,
        docks_count=LONG,
        install_date=pa.date32(),
        removal_date=pa.date32(),
    )


def street_nodes(draw: random.Random) -> pa.Table:
    locations = [
        row[1:] for row in LOCAL_STATIONS[::2] + REMOTE_STATIONS + DIRTY_STATIONS
    ]
    records = [(2**40 + i, *location) for i, location in enumerate(locations)]
    return _to_arrow_table(records, node_id=LONG, latitude=DOUBLE, longitude=DOUBLE)


def street_links(draw: random.Random) -> pa.Table:
    records = [
        (
            link_id,
            *(_maybe_null(draw, 2**40 + draw.randrange(28)) for _ in range(2)),
            _maybe_replace(draw, draw.choice([0, 100, 100, 250]), [-1, None, LARGEST]),
            *(draw.choice(["yes", "no", None]) for _ in range(2)),
            draw.choice(NAMES),
        )
        for link_id in range(70)
    ]
    return _to_arrow_table(
        records,
        link_id=LONG,
        from_node_id=LONG,
        to_node_id=LONG,
        length_m=LONG,
        one_way=TEXT,
        cycle_lane=TEXT,
        street_name=TEXT,
    )


def ride_exports(draw: random.Random) -> pa.Table:
    records = []
    for line_id in range(600):
        ids = [
            _skewed_value(draw, 5, draw.randrange(1_000)),
            _skewed_value(draw, 3, draw.choice(RIDE_STATION_IDS)),
        ]
        ids.append(draw.choice(RIDE_STATION_IDS))
        rental, start, end = (
            _maybe_replace(draw, json.dumps(value), BAD_IDS) for value in ids
        )
        base_json = f'{{"rental_id":{rental},"start_station_id":{start},"end_station_id":{end}}}'
        variants = [
            " " + base_json.replace(",", " ,\r\n\t") + "\n",
            '{"previous":{"start_station_id":1,"end_station_id":2},' + base_json[1:],
            '{"note":"a \\"}\\" \\u00e9",' + base_json[1:],
            '{"note":"a raw\nline break",' + base_json[1:],
            base_json.replace("start_station_id", "START_STATION_ID"),
            base_json.replace('"', "'"),
            base_json[:-1],
            base_json + base_json,
            f"{base_json},{base_json}",
            base_json + "]",
            f"[{base_json}]",
        ]
        payload = _maybe_replace(draw, base_json, variants + BAD_PAYLOADS, chance=0.3)
        records.append((line_id, _random_timestamp(draw) + timedelta(hours=2), payload))
    return _to_arrow_table(records, line_id=LONG, received_at=TIME, payload=TEXT)


def station_feed(draw: random.Random) -> pa.Table:
    records = []
    for reading_id in draw.sample(range(10_000), 1_200):
        feed_stations = (
            LOCAL_STATIONS[:-2]
            + REMOTE_STATIONS
            + [(30, 46.31, 0.0), (99, 46.32, -0.0)]
        )
        station_id, latitude, longitude = _skewed_value(
            draw, LOCAL_STATIONS[4], draw.choice(feed_stations)
        )
        latitude -= draw.choice([0, 0, 0, 0.002]) * (station_id % 3 == 0)
        raw_id = draw.choice(["{}", " {} ", "{:+}", "{:05}"]).format(station_id)
        formats = ["{:.4f}", " {:.7f} ", "{:+.8e}"]
        raw_coords = (
            draw.choice(formats).format(degrees) for degrees in (latitude, longitude)
        )
        records.append(
            (
                reading_id,
                _maybe_replace(draw, raw_id, BAD_FEED_IDS),
                *(
                    _maybe_replace(draw, coord, [*BAD_COORDINATES, "-999"])
                    for coord in raw_coords
                ),
                draw.choice(NAMES),
                draw.choice([0, 0, 0, 0, 5, -1, None]),
                draw.choice([0, 9, 9, 9, 9, -1, None]),
                _maybe_null(draw, _random_timestamp(draw)),
                _random_timestamp(draw),
            )
        )
    return _to_arrow_table(
        records,
        reading_id=LONG,
        id=TEXT,
        latitude=TEXT,
        longitude=TEXT,
        station_name=TEXT,
        bikes_count=LONG,
        empty_docks=LONG,
        reported_at=TIME,
        received_at=TIME,
    )


def gps_trips(draw: random.Random) -> pa.Table:
    edge_cases = [
        (None, 0.0),
        (math.nan, 0.0),
        (0.0, math.inf),
        (91.0, 0.0),
        (0.0, 180.0),
        (-90.0, 33.0),
    ]

    def sample_point():
        _, latitude, longitude = _skewed_value(
            draw, LOCAL_STATIONS[4], draw.choice(LOCAL_STATIONS + REMOTE_STATIONS)
        )
        jittered = min(90.0, latitude + draw.gauss(0, 0.001)), longitude + draw.gauss(
            0, 0.001
        )
        return _maybe_replace(
            draw, jittered, [*edge_cases, (latitude, longitude)], chance=0.1
        )

    records = []
    for trip_id in range(500):
        start = sample_point()
        waypoints = [
            _maybe_null(draw, sample_point()) for _ in range(draw.choice([0, 1, 2, 5]))
        ]
        track = draw.choice([None, waypoints, [start, *waypoints, start]])
        start_time = _maybe_null(draw, _random_timestamp(draw))
        records.append(
            (
                trip_id,
                *start,
                *_maybe_replace(draw, sample_point(), [start]),
                start_time,
                None,
                track,
            )
        )
    return _to_arrow_table(
        records + records[:40] + 250 * records[1:2],
        trip_id=LONG,
        start_latitude=DOUBLE,
        start_longitude=DOUBLE,
        end_latitude=DOUBLE,
        end_longitude=DOUBLE,
        start_date=TIME,
        end_date=TIME,
        track=pa.list_(pa.struct([("latitude", DOUBLE), ("longitude", DOUBLE)])),
    )


def _random_timestamp(draw):
    day = at(_maybe_replace(draw, draw.choice(DAYS), RARE_DAYS))
    offset = timedelta(minutes=15 * draw.randrange(-10, 11))
    return day + offset + draw.choice([0, 0, 0, 1, -1]) * MICROSECOND


def _skewed_value(draw, hot_value, other_value):
    return hot_value if draw.random() < 1 / 3 else other_value


def _maybe_replace(draw, value, replacements, chance=0.05):
    return draw.choice(replacements) if draw.random() < chance else value


def _maybe_null(draw, value):
    return _maybe_replace(draw, value, [None])


def _to_arrow_table(records, **column_types) -> pa.Table:
    columns = (
        pa.array(values, dtype)
        for values, dtype in zip(zip(*records), column_types.values())
    )
    return pa.table(list(columns), names=list(column_types))
