"""Schemas of the source data."""

from collections.abc import Mapping

# The header of a bus position file, in the source's order and spelling.
BUS_FILE_HEADER = (
    "RecordedAtTime",
    "DirectionRef",
    "PublishedLineName",
    "OriginName",
    "OriginLat",
    "OriginLong",
    "DestinationName",
    "DestinationLat",
    "DestinationLong",
    "VehicleRef",
    "VehicleLocation.Latitude",
    "VehicleLocation.Longitude",
    "NextStopPointName",
    "ArrivalProximityText",
    "DistanceFromStop",
    "ExpectedArrivalTime",
    "ScheduledArrivalTime",
)

# The corresponding column names and types in the records table.
BUS_FIELDS = {
    "recorded_at_time": "string",
    "direction_ref": "bigint",
    "published_line_name": "string",
    "origin_name": "string",
    "origin_lat": "double",
    "origin_long": "double",
    "destination_name": "string",
    "destination_lat": "double",
    "destination_long": "double",
    "vehicle_ref": "string",
    "vehicle_location_latitude": "double",
    "vehicle_location_longitude": "double",
    "next_stop_point_name": "string",
    "arrival_proximity_text": "string",
    "distance_from_stop": "double",
    "expected_arrival_time": "string",
    "scheduled_arrival_time": "string",
}

# Each weather variable is a wide table: a time column, then one column of this type per city.
WEATHER_TIME_COLUMN = "datetime"
WEATHER_VARIABLES = {
    "temperature": "double",
    "humidity": "double",
    "weather_description": "string",
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


RECORDS_SCHEMA = to_ddl({**BUS_FIELDS, "load_no": "bigint"})
FEED_SCHEMA = to_ddl(
    {
        "feed_id": "bigint",
        "received_at": "timestamp",
        **dict.fromkeys(BUS_FIELDS, "string"),
    }
)
ARCHIVES_SCHEMA = "file_name string, content binary"
FILE_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
