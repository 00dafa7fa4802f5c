"""Explicit schemas of the stored tables and of the landed API responses.

Every reader applies one of these instead of inferring types, so a file with
a missing or oddly typed column fails loudly instead of changing the plan.
"""

from pyspark.sql import types as T

METRICS = ("soc", "soh", "battery_voltage", "current", "battery_temp", "charge_cycle")

TELEMETRY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("vehicle_id", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in METRICS],
        T.StructField("created_at", T.TimestampType()),
    ]
)

DISTANCE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

ODOMETER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("odometer_km", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("request_seq", T.LongType()),
        T.StructField("cycle_id", T.LongType()),
        T.StructField("collection", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("fetched_at_ms", T.LongType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("start_time", T.LongType()),
        T.StructField("end_time", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

ALERTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("alert_value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

TELEMETRY_COLUMNS = [f.name for f in TELEMETRY.fields]
DISTANCE_COLUMNS = [f.name for f in DISTANCE.fields]
RESPONSE_COLUMNS = [f.name for f in RESPONSES.fields]
