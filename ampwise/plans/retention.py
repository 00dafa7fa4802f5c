"""A live telemetry store that stays small: old samples move to an archive, and hourly energy
totals take their place.

The live store, the archive and the totals are tables of one store, which changes in one
step: no sample leaves the live store before the archive holds it, and no reader
sees it counted twice. Each vehicle's last old sample stays in the live store as
well, since it opens the next interval. So energy summed over the hourly totals
and over the live store is the energy of all time.

Samples that arrive after their time was archived are moved by the next run. It reads
only the archived samples of the same vehicle and hour again: an hour's own sums are
kept apart from the interval that leads into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ampwise.functions.columns import KWH_DIVISOR, MS_PER_DAY, MS_PER_HOUR, interval_kwh, utc_hour
from ampwise.operators.energy import ORDER, STATES, prepare_telemetry
from ampwise.operators.sequence import ordered_scan
from ampwise.plans.stores import DATE, ROWS
from ampwise.sources.store import Change, Store, newest

ARCHIVE, HOURS, TOTALS = "archive", "hours", "hourly_energy"
KEY = ("vehicle_id", "hour")
TOTAL_COLUMNS = ["samples", "energy_charged_kwh", "energy_discharged_kwh", "charge_time_h", "discharge_time_h", "idle_time_h"]


def hour_sums(samples: DataFrame) -> DataFrame:
    """For each vehicle and hour: samples, intervals within the hour by state, and the first and last sample."""
    t = prepare_telemetry(samples).select("vehicle_id", *ORDER, "state", "power_w")
    t = ordered_scan(t, "vehicle_id", ORDER, lags=("timestamp_ms", "power_w"), share_shuffle=True)
    hour = utc_hour("timestamp_ms")
    ms = F.when(utc_hour("prev_timestamp_ms") == hour, F.col("timestamp_ms") - F.col("prev_timestamp_ms"))
    t = t.withColumns({"hour": hour, "ms": F.coalesce(ms, F.lit(0)), "kwh": interval_kwh("power_w", "prev_power_w", ms)})
    sample = F.struct(*ORDER, "power_w", "state")
    sums = [F.coalesce(F.sum(F.when(F.col("state") == s, F.col(c))), F.lit(0)).alias(f"{c}_{s}") for s in STATES for c in ("ms", "kwh")]
    return t.groupBy(*KEY).agg(F.count(F.lit(1)).alias("samples"), *sums, F.min(sample).alias("first"), F.max(sample).alias("last"))


def hour_totals(hours: DataFrame) -> DataFrame:
    """Energy and time of all intervals that close in each hour."""
    before = F.lag("last").over(Window.partitionBy("vehicle_id").orderBy("hour"))
    h = hours.withColumn("before", before)
    ms = F.coalesce(F.col("first.timestamp_ms") - F.col("before.timestamp_ms"), F.lit(0))
    kwh = interval_kwh("first.power_w", "before.power_w", ms)

    def total(column: str, state: str, led_in):
        return F.col(f"{column}_{state}") + F.when(F.col("first.state") == state, led_in).otherwise(0)

    return h.select(*KEY, "samples", *[(total("kwh", s, kwh) / KWH_DIVISOR).alias(c) for s, c in zip(STATES, TOTAL_COLUMNS[1:3])],
                    *[(total("ms", s, ms) / MS_PER_HOUR).alias(c) for s, c in zip(STATES, TOTAL_COLUMNS[3:])])


def retire(spark: SparkSession, path: str, cutoff_ms: int) -> DataFrame:
    """Moves the samples before ``cutoff_ms`` of the live store at ``path`` to its archive, and returns
    the hourly totals of all archived samples. A repeated run changes nothing."""
    store = Store(spark, path)
    live = store.read(ROWS)
    is_old = F.col("timestamp_ms") < cutoff_ms
    old = live.where(is_old & (F.unix_date(DATE) <= cutoff_ms // MS_PER_DAY))
    dates = [r[0] for r in old.select(DATE).distinct().collect()]
    fresh = samples = old
    if ARCHIVE in store:
        archived = store.read(ARCHIVE, dates)
        fresh = old.join(archived.select("id"), "id", "left_anti").select(*old.columns)
        hour = utc_hour("timestamp_ms").alias("hour")
        touched = fresh.select("vehicle_id", hour).distinct()
        samples = fresh.unionByName(archived.select("*", hour).join(touched, [*KEY], "left_semi").select(*old.columns))
        if fresh.isEmpty():
            return hourly_energy(spark, path)
    version = F.lit(store.state["version"]).alias("version")
    hours = hour_sums(samples).select("*", version)
    every = newest(store.read(HOURS).unionByName(hours), KEY, "version") if HOURS in store else hours
    totals = hour_totals(every)
    if TOTALS in store:
        totals = totals.exceptAll(store.read(TOTALS).drop("version"))
    last = old.groupBy("vehicle_id").agg(F.max_by(F.struct(*old.columns), F.struct(*ORDER)).alias("last")).select("last.*")
    kept = store.read(ROWS, dates).where(~is_old).unionByName(last)
    store.commit(Change(ARCHIVE, fresh, by=DATE),
                 Change(HOURS, hours, key=KEY, order="version"),
                 Change(TOTALS, totals.select("*", version), key=KEY, order="version"),
                 Change(ROWS, kept, by=DATE, replace=dates))
    return hourly_energy(spark, path)


def hourly_energy(spark: SparkSession, path: str) -> DataFrame:
    return Store(spark, path).read(TOTALS).select(*KEY, *TOTAL_COLUMNS)


# Reference SQL (DuckDB dialect) over a view named like the stored table, for samples before 15 February 2026.

HOURLY_TOTALS_SQL = """
WITH s AS (
  SELECT vehicle_id, id, timestamp_ms, CASE WHEN NOT isnan("current") THEN "current" END AS c,
    CASE WHEN NOT isnan(battery_voltage) AND NOT isnan("current") THEN battery_voltage * abs("current") END AS p
  FROM telemetry WHERE timestamp_ms < 1771113600000),
i AS (SELECT *, timestamp_ms - lag(timestamp_ms) OVER w AS d, coalesce((p + lag(p) OVER w) * (timestamp_ms - lag(timestamp_ms) OVER w), 0) AS e
      FROM s WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp_ms, id))
SELECT vehicle_id, date_trunc('hour', make_timestamp(timestamp_ms * 1000)) AS hour, count(*) AS samples,
  coalesce(sum(e) FILTER (c < -0.5), 0) / 7200000000.0 AS energy_charged_kwh,
  coalesce(sum(e) FILTER (c > 0.5), 0) / 7200000000.0 AS energy_discharged_kwh,
  coalesce(sum(d) FILTER (c < -0.5), 0) / 3600000.0 AS charge_time_h, coalesce(sum(d) FILTER (c > 0.5), 0) / 3600000.0 AS discharge_time_h,
  coalesce(sum(d) FILTER (c IS NULL OR c BETWEEN -0.5 AND 0.5), 0) / 3600000.0 AS idle_time_h
FROM i GROUP BY ALL
"""
