"""Record layouts: ping, vehicle state and alert."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 fields of a position report, in CSV column order (lon comes before lat).
PING_FIELDS: list[tuple[str, T.DataType]] = [
    ("timestamp", T.LongType()),
    ("line_id", T.StringType()),
    ("direction", T.StringType()),
    ("journey_pattern_id", T.StringType()),
    ("time_frame", T.StringType()),
    ("vehicle_journey_id", T.StringType()),
    ("operator", T.StringType()),
    ("congestion", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("lat", T.DoubleType()),
    ("delay", T.DoubleType()),
    ("block_id", T.StringType()),
    ("vehicle_id", T.StringType()),
    ("stop_id", T.StringType()),
    ("at_stop", T.IntegerType()),
]
PING_COLUMNS = [name for name, _ in PING_FIELDS]
PING_TEXT_COLUMNS = [n for n, t in PING_FIELDS if isinstance(t, T.StringType)]
PING_DOUBLE_COLUMNS = [n for n, t in PING_FIELDS if isinstance(t, T.DoubleType)]

PING = T.StructType([T.StructField(n, t, True) for n, t in PING_FIELDS])

# A stored ping row: the report plus the time it reached the collector.
PING_ROW = T.StructType(PING.fields + [T.StructField("record_ts", T.TimestampType(), True)])
PING_ROW_COLUMNS = PING_COLUMNS + ["record_ts"]

ALERT = T.StructType(
    [
        T.StructField("timestampStart", T.LongType(), True),
        T.StructField("timestampFinish", T.LongType(), True),
        T.StructField("vehicleId", T.StringType(), True),
        T.StructField("eventTimestamp", T.LongType(), True),
        T.StructField("cumAvgSpeed", T.DoubleType(), True),
    ]
)
ALERT_COLUMNS = [f.name for f in ALERT.fields]

VEHICLE_STATE = T.StructType(
    [
        T.StructField("vehicleID", T.StringType(), True),
        T.StructField("currentCumAvg", T.DoubleType(), True),
        T.StructField("count", T.LongType(), True),
        T.StructField("currentEvent", PING, True),
        T.StructField("timestampStart", T.LongType(), True),
        T.StructField("timestampFinish", T.LongType(), True),
    ]
)

# A topic message as the Kafka source presents it, minus headers.
MESSAGE = T.StructType(
    [
        T.StructField("offset", T.LongType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("record_ts", T.TimestampType(), True),
    ]
)

PING_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
