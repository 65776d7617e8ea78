"""Input table schemas, and the column names and labels shared by all jobs."""

START = "start_station_id"
END = "end_station_id"
PAIR = (START, END)

START_POINT = ("start_latitude", "start_longitude")
END_POINT = ("end_latitude", "end_longitude")
COORDINATES = (*START_POINT, *END_POINT)

# Output labels for missing values and rolled-up dimensions.
UNKNOWN = "unknown"
ALL = "ALL"

RIDES = """
    rental_id BIGINT, start_station_id BIGINT, end_station_id BIGINT,
    start_station_name STRING, end_station_name STRING,
    start_date TIMESTAMP, end_date TIMESTAMP, duration BIGINT,
    bike_id BIGINT, bike_model STRING, loaded_at TIMESTAMP
"""

STATIONS = """
    id BIGINT, latitude DOUBLE, longitude DOUBLE, station_name STRING,
    docks_count BIGINT, install_date DATE, removal_date DATE
"""

RIDE_EXPORTS = "line_id BIGINT, received_at TIMESTAMP, payload STRING"

STATION_FEED = """
    reading_id BIGINT, id STRING, latitude STRING, longitude STRING, station_name STRING,
    bikes_count BIGINT, empty_docks BIGINT, reported_at TIMESTAMP, received_at TIMESTAMP
"""

GPS_TRIPS = """
    trip_id BIGINT, start_latitude DOUBLE, start_longitude DOUBLE,
    end_latitude DOUBLE, end_longitude DOUBLE, start_date TIMESTAMP, end_date TIMESTAMP,
    track ARRAY<STRUCT<latitude: DOUBLE, longitude: DOUBLE>>
"""

STREET_NODES = "node_id BIGINT, latitude DOUBLE, longitude DOUBLE"

STREET_LINKS = """
    link_id BIGINT, from_node_id BIGINT, to_node_id BIGINT, length_m BIGINT,
    one_way STRING, cycle_lane STRING, street_name STRING
"""
