"""Live views of stored telemetry that late samples change.

One stream keeps a summary for each vehicle and UTC day (see
``operators.daily_state``); energy totals, hourly fleet energy, alert counts and
sensor-offline alerts are read from it. A micro-batch writes rows only for the
vehicles and days it touches, and reads earlier samples only of days to which
some came late. Samples, summaries and the number of the batch are committed
in one step (see ``sources.store``), so a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampwise import schemas
from ampwise.functions.columns import KWH_DIVISOR, utc_day
from ampwise.operators import daily_state as ds
from ampwise.plans import stores
from ampwise.sources.store import Change, Store
from ampwise.streaming.state import run_to_end

SAMPLES, DAYS, OFFLINE = "samples", "days", "offline"
VERSIONED_DAYS = ds.SUMMARY + ", version bigint"
OFFLINE_ROWS = "vehicle_id string, event_date date, id bigint, timestamp_ms bigint, streak bigint, leading boolean, version bigint"


def advance(batch: DataFrame, batch_id: int, path: str) -> None:
    """Brings the views up to date with a micro-batch of samples."""
    store = Store(batch.sparkSession, path)
    if store.batch >= batch_id:
        return
    new = batch.select(*schemas.TELEMETRY_COLUMNS)
    dated = new.withColumn(ds.DAY, utc_day("timestamp_ms"))
    version = F.lit(batch_id).cast("bigint").alias("version")
    summaries, offline, cached = ds.advance(
        lambda days: store.read(DAYS, days, VERSIONED_DAYS), lambda days: store.read(SAMPLES, days, dated.schema).drop(ds.DAY), new, batch_id)
    # Every task has vehicles of every day; brought together by day, they fill few files.
    summaries, offline = (df.select("*", version).hint("rebalance", ds.DAY) for df in (summaries, offline))
    store.commit(
        Change(SAMPLES, dated, by=ds.DAY), Change(DAYS, summaries, by=ds.DAY, key=tuple(ds.KEY), order="version"),
        Change(OFFLINE, offline, by=ds.DAY), batch=batch_id)
    for df in cached:
        df.unpersist()


def vehicle_day_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str, trigger: dict | None = None,
                       files_per_trigger: int | None = None):
    """Follows the telemetry files under ``source``; the views are read from ``out_dir``."""
    reader = spark.readStream.schema(schemas.TELEMETRY)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    w = reader.parquet(source).writeStream.foreachBatch(lambda batch, batch_id: advance(batch, batch_id, out_dir))
    return run_to_end(w.option("checkpointLocation", checkpoint), trigger)


def _days(spark: SparkSession, out_dir: str) -> DataFrame:
    return Store(spark, out_dir).read(DAYS, schema=VERSIONED_DAYS)


def read_offline_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every sensor-offline alert as it holds now."""
    store = Store(spark, out_dir)
    days = store.read(DAYS, schema=VERSIONED_DAYS)
    listed = store.read(OFFLINE, schema=OFFLINE_ROWS).join(days.select(*ds.KEY, "rebuilt"), ds.KEY)
    return ds.offline_alerts(days, listed.where(F.col("version") >= F.col("rebuilt")))


def read_alert_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alerts for each type and vehicle."""
    return ds.alert_counts(_days(spark, out_dir))


def read_hourly_energy(spark: SparkSession, out_dir: str) -> DataFrame:
    """Fleet energy for each UTC hour."""
    return ds.hourly_energy(_days(spark, out_dir)).groupBy("hour").agg(
        F.count("*").alias("vehicles"), F.sum("samples").alias("samples"),
        (F.sum("charged") / KWH_DIVISOR).alias("charged_kwh"), (F.sum("discharged") / KWH_DIVISOR).alias("discharged_kwh"))


def read_live_energy(spark: SparkSession, out_dir: str) -> DataFrame:
    """Energy and time in each state for each vehicle."""
    totals = ds.vehicle_totals(_days(spark, out_dir))
    return stores.state_to_summary(totals, spark.createDataFrame([], schemas.DISTANCE)).drop("distance_km", "energy_effic_kwhpkm")
