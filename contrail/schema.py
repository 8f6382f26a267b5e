"""Schemas shared by every layer: the flight record, the JSON message and the archive."""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The seven columns of a flight record, in table order.
FLIGHT_COLUMNS = [
    "FL_DATE",
    "OP_UNIQUE_CARRIER",
    "ORIGIN",
    "DEST",
    "DEP_DELAY",
    "ARR_DELAY",
    "CANCELLED",
]

CODE_COLUMNS = ["OP_UNIQUE_CARRIER", "ORIGIN", "DEST"]
MEASURE_COLUMNS = ["DEP_DELAY", "ARR_DELAY", "CANCELLED"]

FLIGHT_SCHEMA = StructType(
    [
        StructField("FL_DATE", DateType()),
        StructField("OP_UNIQUE_CARRIER", StringType()),
        StructField("ORIGIN", StringType()),
        StructField("DEST", StringType()),
        StructField("DEP_DELAY", DoubleType()),
        StructField("ARR_DELAY", DoubleType()),
        StructField("CANCELLED", DoubleType()),
    ]
)

# The JSON payload of a live message: the flight record with the day as ISO text.
MESSAGE_SCHEMA = StructType(
    [
        StructField("FL_DATE", StringType()),
        StructField("OP_UNIQUE_CARRIER", StringType()),
        StructField("ORIGIN", StringType()),
        StructField("DEST", StringType()),
        StructField("DEP_DELAY", DoubleType()),
        StructField("ARR_DELAY", DoubleType()),
        StructField("CANCELLED", DoubleType()),
    ]
)

# What a message broker source hands to Spark (the Kafka source's columns).
BROKER_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Header line of a standard archive CSV file, as exported.
STANDARD_HEADER = "YEAR,FL_DATE,OP_UNIQUE_CARRIER,ORIGIN,DEST,DEP_DELAY,ARR_DELAY,CANCELLED,DISTANCE"

# Name of the live topic.
LIVE_TOPIC = "flights_live"

# Default table names.
HISTORY_TABLE = "history_flights"
REALTIME_TABLE = "realtime_flights"
AIRLINE_STATS_TABLE = "airline_stats"
ROUTE_STATS_TABLE = "route_stats"
