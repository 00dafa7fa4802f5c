"""Structured Streaming queries over the landing folder and the telemetry store.

Ingest follows the landed API calls (every 30 s for CAN, every 5 minutes
for distance) and writes exactly once: calls that an earlier batch stored are
skipped, and no line is too late. All that a micro-batch stores is committed in one
step with its number (see ``sources.store``), so a replayed batch adds nothing, and the
files a batch opens don't grow in number while the stream runs. Views that late
samples change are in ``live``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ampwise import schemas
from ampwise.functions import payloads as pl
from ampwise.operators import alerts as al
from ampwise.operators import energy as en
from ampwise.operators import ingest as ig
from ampwise.plans.stores import with_event_date
from ampwise.sources.store import Change, Store

TELEMETRY_TRIGGER = {"processingTime": "30 seconds"}
DISTANCE_TRIGGER = {"processingTime": "5 minutes"}


def _stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None,
            fmt: str = "parquet") -> DataFrame:
    """Files under ``path`` as a stream with a fixed schema: Parquet, or JSON
    lines (fields outside the schema are ignored)."""
    r = spark.readStream.schema(schema)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.json(path) if fmt == "json" else r.parquet(path)


#: Calls stored so far, by the hour in which they landed.
SEEN, LANDED = "seen", "landed_hour"
SEEN_CALLS = f"request_seq bigint, {LANDED} string"


def landed_hour() -> Column:
    return F.date_format(F.date_trunc("hour", "landed_at"), "yyyy-MM-dd-HH")


def new_calls(batch: DataFrame, store: Store) -> DataFrame:
    """The batch's calls that no earlier batch stored, each once, however late they land.

    Copies of a line share landed_at, so only the hours that the batch covers are
    looked up, and each hour has a few files."""
    hours = [r[0] for r in batch.select(landed_hour()).distinct().collect()]
    held = store.read(SEEN, hours, SEEN_CALLS).select("request_seq")
    return batch.dropDuplicates(["request_seq"]).join(held, "request_seq", "left_anti").select(*batch.columns)


def seen(calls: DataFrame) -> Change:
    return Change(SEEN, calls.select("request_seq", landed_hour().alias(LANDED)), by=LANDED)


# ---- ingest ---------------------------------------------------------------

def _cycle_counts(validated: DataFrame) -> DataFrame:
    failed = F.col("failure_reason").isNotNull()
    return validated.groupBy("cycle_id").agg(
        F.count_if(~failed).alias("success_count"), F.count_if(failed).alias("failed_count")
    )


def read_ingested(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    schema = schemas.TELEMETRY if kind == "telemetry" else schemas.DISTANCE
    return Store(spark, out_dir).read(kind, schema=schema).select(*schema.fieldNames())


def read_calls(spark: SparkSession, out: str) -> DataFrame:
    return Store(spark, out).read("calls", schema=schemas.RESPONSES).select(*schemas.RESPONSES.fieldNames())


CYCLE_PARTS = T.StructType([
    T.StructField("cycle_id", T.LongType()), T.StructField("has_roster", T.BooleanType()),
    T.StructField("total_vehicles", T.LongType()), T.StructField("success_count", T.LongType()),
    T.StructField("failed_count", T.LongType()),
    T.StructField("failed", T.ArrayType(T.StructType([
        T.StructField("request_seq", T.LongType()), T.StructField("vehicle_id", T.StringType())]))),
])


def read_cycle_summary(spark: SparkSession, out: str) -> DataFrame:
    s = Store(spark, out).read("parts", schema=CYCLE_PARTS).groupBy("cycle_id").agg(
        F.bool_or("has_roster").alias("has_roster"),
        *[F.sum(c).alias(c) for c in ("total_vehicles", "success_count", "failed_count")],
        F.array_sort(F.flatten(F.collect_list("failed"))).alias("failed"),
    )
    return s.where("has_roster").select("cycle_id", "total_vehicles", "success_count", "failed_count",
                                        F.col("failed.vehicle_id").alias("failed_vehicles"))


# ---- live views over stored telemetry -----------------------------------------

def telemetry_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return _stream(spark, path, schemas.TELEMETRY, files_per_trigger)


STATUS_COLUMNS = ["id", "timestamp_ms", *schemas.METRICS]


def read_status_board(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType([T.StructField("vehicle_id", T.StringType()),
                           *[f for f in schemas.TELEMETRY.fields if f.name in STATUS_COLUMNS]])
    return en.latest_vehicle_status(Store(spark, out).read("board", schema=schema).select(*schema.fieldNames()))


def read_distance_board(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType([T.StructField("vehicle_id", T.StringType()), T.StructField("id", T.LongType()),
                           T.StructField("timestamp_ms", T.LongType()), T.StructField("distance_km", T.DoubleType())])
    return Store(spark, out).read("board", schema=schema).select(*schema.fieldNames())
