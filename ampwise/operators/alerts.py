"""Alert rules over stored telemetry and the reports built from them.

Threshold rules are data: a name, a predicate and the column whose value is
reported. All four run in one pass over the scan with no shuffle; a sample
raises zero to three alerts. The sensor-offline rule needs each vehicle's
ordered series and uses the skew-safe ordered scan.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampwise.functions.columns import MS_PER_HOUR, decimal_text, epoch_ms_to_timestamp, utc_day
from ampwise.operators.sequence import ordered_scan, runs
from ampwise.sources.tables import clean_metrics

ORDER = ("timestamp_ms", "id")
SENSOR_OFFLINE = "SENSOR_OFFLINE"
OFFLINE_MIN_STREAK = 10
ALERT_COLUMNS = ["id", "timestamp_ms", "vehicle_id", "alert_type", "alert_value", "timestamp"]


class Rule(NamedTuple):
    name: str
    predicate: Column
    value: str


def default_rules(low_soc: float = 10.0, high_soc: float = 98.0, max_temp: float = 50.0,
                  min_voltage: float = 44.0, max_voltage: float = 58.0) -> list[Rule]:
    """The four threshold rules; all bounds are strict, so a value exactly on
    a bound does not fire, and a NULL operand never fires."""
    soc, cur = F.col("soc"), F.col("current")
    temp, volt = F.col("battery_temp"), F.col("battery_voltage")
    return [
        Rule("LOW_BATTERY", soc < low_soc, "soc"),
        Rule("OVERCHARGING", (soc > high_soc) & (cur < 0), "current"),
        Rule("OVERHEATING", temp > max_temp, "battery_temp"),
        Rule("VOLTAGE_OUT_OF_RANGE", (volt < min_voltage) | (volt > max_voltage), "battery_voltage"),
    ]


def fired_rules(telemetry: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """One row per (sample, fired rule) with the numeric value, in one scan.

    The rules, or-ed over the raw columns, are applied first: a superset of
    the samples that fire (a NaN may pass it, and is dropped once read as
    NULL), which Parquet row-group statistics can use to skip data."""
    rules = list(rules or default_rules())
    t = clean_metrics(telemetry.where(reduce(operator.or_, [r.predicate for r in rules])))
    hits = F.array_compact(
        F.array(*[F.when(r.predicate, F.struct(F.lit(r.name).alias("alert_type"), F.col(r.value).alias("value")))
                  for r in rules])
    )
    return t.select("id", "timestamp_ms", "vehicle_id", F.inline(hits))


def threshold_alerts(telemetry: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Threshold alerts with the value as exact decimal text."""
    return fired_rules(telemetry, rules).select(
        "id", "timestamp_ms", "vehicle_id", "alert_type", decimal_text("value").alias("alert_value")
    )


def offline_streaks(telemetry: DataFrame, hot: Sequence | None = None, **kw) -> DataFrame:
    """Per sample, the number of consecutive samples up to it with no
    temperature reading (0 on a sample with a reading)."""
    t = clean_metrics(telemetry, ["battery_temp"]).select("id", "timestamp_ms", "vehicle_id", "battery_temp")
    t = ordered_scan(
        t, "vehicle_id", ORDER, seq="_seq",
        seq_of_last={"_last_reading": F.col("battery_temp").isNotNull()},
        hot=hot, **kw,
    )
    return t.withColumn("streak", F.col("_seq") - F.coalesce(F.col("_last_reading"), F.lit(0))).drop(
        "_seq", "_last_reading"
    )


def sensor_offline_alerts(telemetry: DataFrame, min_streak: int = OFFLINE_MIN_STREAK,
                          hot: Sequence | None = None, **kw) -> DataFrame:
    """One alert per sample whose missing-temperature streak reached min_streak; samples without a vehicle raise none."""
    s = offline_streaks(telemetry.where(F.col("vehicle_id").isNotNull()), hot=hot, **kw)
    return s.where(F.col("streak") >= min_streak).select(
        "id", "timestamp_ms", "vehicle_id", F.col("streak").cast("bigint").alias("streak"),
        F.lit(SENSOR_OFFLINE).alias("alert_type"), F.lit("NA").alias("alert_value"),
    )


def alerts_log(telemetry: DataFrame, rules: Sequence[Rule] | None = None,
               hot: Sequence | None = None, **kw) -> DataFrame:
    """All alerts of one detection run: threshold then sensor-offline, with a UTC timestamp."""
    basic = threshold_alerts(telemetry, rules)
    offline = sensor_offline_alerts(telemetry, hot=hot, **kw).drop("streak")
    both = basic.unionByName(offline)
    return both.withColumn("timestamp", epoch_ms_to_timestamp("timestamp_ms")).select(*ALERT_COLUMNS)


def alerts_summary(alerts: DataFrame) -> DataFrame:
    """Alert count per (type, vehicle)."""
    return alerts.groupBy("alert_type", "vehicle_id").agg(F.count(F.lit(1)).alias("alert_count"))


def alerts_by_type(alerts: DataFrame) -> DataFrame:
    """Alert count per type."""
    return alerts.groupBy("alert_type").agg(F.count(F.lit(1)).alias("alert_count"))


def alerts_by_vehicle(alerts: DataFrame) -> DataFrame:
    """Alert count per vehicle."""
    return alerts.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("alert_count"))


def alerts_daily_by_type(alerts: DataFrame) -> DataFrame:
    """Alerts per UTC day and type with distinct vehicles affected."""
    return alerts.groupBy(utc_day("timestamp_ms").alias("day"), "alert_type").agg(
        F.count(F.lit(1)).alias("alert_count"), F.countDistinct("vehicle_id").alias("vehicles")
    )


def alert_episodes(telemetry: DataFrame, rules: Sequence[Rule] | None = None,
                   hot: Sequence | None = None, **kw) -> DataFrame:
    """Maximal runs of consecutive samples of one vehicle that fire the same rule."""
    rules = list(rules or default_rules())
    t = clean_metrics(telemetry)
    names = {r.name: f"r{i}" for i, r in enumerate(rules)}
    t = runs(t, "vehicle_id", ORDER, {names[r.name]: r.predicate for r in rules}, hot=hot, **kw)
    per_rule = F.array(*[
        F.when(F.col(f"{names[r.name]}_run").isNotNull(),
               F.struct(F.lit(r.name).alias("alert_type"), F.col(f"{names[r.name]}_run").alias("run"),
                        F.col(r.value).alias("value")))
        for r in rules
    ])
    e = t.select("vehicle_id", "id", "timestamp_ms", F.inline(F.array_compact(per_rule)))
    order = F.struct(*ORDER)
    return e.groupBy("vehicle_id", "alert_type", "run").agg(
        F.min_by("id", order).alias("start_id"),
        F.min("timestamp_ms").alias("start_ms"),
        F.max("timestamp_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("samples"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ).drop("run")


def sensor_offline_episodes(telemetry: DataFrame, min_streak: int = OFFLINE_MIN_STREAK,
                            hot: Sequence | None = None, **kw) -> DataFrame:
    """Silent-temperature runs of at least ``min_streak`` samples, with the alerts each raised."""
    t = clean_metrics(telemetry, ["battery_temp"]).select("id", "timestamp_ms", "vehicle_id", "battery_temp")
    t = runs(t, "vehicle_id", ORDER, {"silent": F.col("battery_temp").isNull()}, hot=hot, **kw)
    order = F.struct(*ORDER)
    g = t.where(F.col("silent_run").isNotNull()).groupBy("vehicle_id", "silent_run").agg(
        F.min_by("id", order).alias("start_id"),
        F.min("timestamp_ms").alias("start_ms"),
        F.max("timestamp_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("samples"),
    )
    return g.where(F.col("samples") >= min_streak).select(
        "vehicle_id", "start_id", "start_ms", "end_ms", "samples",
        (F.col("samples") - F.lit(min_streak - 1)).alias("alerts"),
    )


def alert_recurrence(telemetry: DataFrame, hot: Sequence | None = None, **kw) -> DataFrame:
    """Per vehicle and alert type, the hours between one episode's end and the next one's start."""
    offline = sensor_offline_episodes(telemetry, hot=hot, **kw).withColumn("alert_type", F.lit(SENSOR_OFFLINE))
    cols = ["vehicle_id", "alert_type", "start_id", "start_ms", "end_ms"]
    e = alert_episodes(telemetry, hot=hot, **kw).select(*cols).unionByName(offline.select(*cols))
    e = e.withColumn("series", F.to_json(F.struct("vehicle_id", "alert_type")))
    e = ordered_scan(e, "series", ("start_ms", "start_id"), lags=("end_ms",))
    gap = (F.col("start_ms") - F.col("prev_end_ms")) / F.lit(float(MS_PER_HOUR))
    return e.withColumn("gap_h", gap).groupBy("vehicle_id", "alert_type").agg(
        F.count(F.lit(1)).alias("episodes"), F.min("start_ms").alias("first_start_ms"), F.max("end_ms").alias("last_end_ms"),
        F.min("gap_h").alias("min_gap_h"), F.median("gap_h").alias("median_gap_h"),
        F.avg("gap_h").alias("mean_gap_h"), F.max("gap_h").alias("max_gap_h"))


def compare_alerts(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Every alert of the store or of a new run, and whether it is new, still held or
    withdrawn. An alert is its vehicle, time and type; both sides may repeat it."""
    key = ["vehicle_id", "timestamp_ms", "alert_type"]
    rows = stored.select(*key, F.lit(1).alias("s"), F.lit(0).alias("n"), "created_at").unionByName(
        fresh.select(*key, F.lit(0).alias("s"), F.lit(1).alias("n"), F.lit(None).cast("timestamp").alias("created_at")))
    found = rows.groupBy(*key).agg(F.sum("s").alias("stored_rows"), F.sum("n").alias("new_rows"),
                                   F.min("created_at").alias("first_stored_at"))
    status = F.when(F.col("stored_rows") == 0, "NEW").when(F.col("new_rows") == 0, "WITHDRAWN").otherwise("HELD")
    return found.select(*key, status.alias("status"), "stored_rows", "new_rows", "first_stored_at")


def heavy_alert_vehicles(alerts: DataFrame, share: float = 0.01) -> DataFrame:
    """Vehicles holding at least ``share`` of all alerts, with exact counts.

    Counting per vehicle combines partially on every task (bounded memory per
    task) and the final counts are exact, which meets any error bound."""
    from ampwise.plans.workspace import materialize

    per_vehicle = materialize(alerts_by_vehicle(alerts))
    total = per_vehicle.agg(F.sum("alert_count")).first()[0] or 0
    out = per_vehicle.where(F.col("alert_count") >= F.lit(total * share))
    return out.select(
        "vehicle_id", "alert_count", (F.col("alert_count") / F.lit(float(total) or 1.0)).alias("share")
    )


# Reference SQL (DuckDB dialect) over a view named telemetry; the tests compare
# the DataFrame results with it.

THRESHOLD_ALERTS_SQL = """
WITH t AS (
  SELECT id, timestamp_ms, vehicle_id,
    CASE WHEN NOT isnan(soc) THEN soc END AS soc,
    CASE WHEN NOT isnan("current") THEN "current" END AS cur,
    CASE WHEN NOT isnan(battery_temp) THEN battery_temp END AS temp,
    CASE WHEN NOT isnan(battery_voltage) THEN battery_voltage END AS volt
  FROM telemetry)
SELECT id, timestamp_ms, vehicle_id, 'LOW_BATTERY' AS alert_type, CAST(soc AS VARCHAR) AS alert_value FROM t WHERE soc < 10
UNION ALL SELECT id, timestamp_ms, vehicle_id, 'OVERCHARGING', CAST(cur AS VARCHAR) FROM t WHERE soc > 98 AND cur < 0
UNION ALL SELECT id, timestamp_ms, vehicle_id, 'OVERHEATING', CAST(temp AS VARCHAR) FROM t WHERE temp > 50
UNION ALL SELECT id, timestamp_ms, vehicle_id, 'VOLTAGE_OUT_OF_RANGE', CAST(volt AS VARCHAR) FROM t WHERE volt < 44 OR volt > 58
"""

SENSOR_OFFLINE_ALERTS_SQL = """
WITH t AS (
  SELECT id, timestamp_ms, vehicle_id,
    CASE WHEN NOT isnan(battery_temp) THEN battery_temp END AS temp,
    row_number() OVER w AS rn
  FROM telemetry WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp_ms, id)),
s AS (
  SELECT *, rn - coalesce(max(CASE WHEN temp IS NOT NULL THEN rn END) OVER (
      PARTITION BY vehicle_id ORDER BY timestamp_ms, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS streak
  FROM t)
SELECT id, timestamp_ms, vehicle_id, CAST(streak AS BIGINT) AS streak, 'SENSOR_OFFLINE' AS alert_type, 'NA' AS alert_value
FROM s WHERE streak >= 10
"""

ALERTS_LOG_SQL = f"""
SELECT id, timestamp_ms, vehicle_id, alert_type, alert_value, make_timestamp(timestamp_ms * 1000) AS "timestamp"
FROM ({THRESHOLD_ALERTS_SQL}
      UNION ALL SELECT id, timestamp_ms, vehicle_id, alert_type, alert_value FROM ({SENSOR_OFFLINE_ALERTS_SQL}))
"""

ALERTS_SUMMARY_SQL = f"""
WITH a AS ({ALERTS_LOG_SQL}), c AS (SELECT alert_type, vehicle_id, count(*) AS alert_count FROM a GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY alert_type, alert_count DESC, vehicle_id) AS position FROM c
"""

ALERTS_BY_TYPE_SQL = f"""
WITH a AS ({ALERTS_LOG_SQL}), c AS (SELECT alert_type, count(*) AS alert_count FROM a GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY alert_count DESC, alert_type) AS position FROM c
"""

TOP_ALERT_VEHICLES_SQL = f"""
WITH a AS ({ALERTS_LOG_SQL}), c AS (SELECT vehicle_id, count(*) AS alert_count FROM a GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY alert_count DESC, vehicle_id) AS position FROM c)
SELECT * FROM r WHERE position <= 10
"""

ALERTS_DAILY_SQL = f"""
WITH a AS ({ALERTS_LOG_SQL})
SELECT CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS day, alert_type,
  count(*) AS alert_count, count(DISTINCT vehicle_id) AS vehicles
FROM a GROUP BY ALL
"""

ALERT_EPISODES_SQL = """
WITH t AS (
  SELECT id, timestamp_ms, vehicle_id,
    CASE WHEN NOT isnan(soc) THEN soc END AS soc,
    CASE WHEN NOT isnan("current") THEN "current" END AS cur,
    CASE WHEN NOT isnan(battery_temp) THEN battery_temp END AS temp,
    CASE WHEN NOT isnan(battery_voltage) THEN battery_voltage END AS volt
  FROM telemetry),
f AS (
  SELECT vehicle_id, id, timestamp_ms, 'LOW_BATTERY' AS alert_type, coalesce(soc < 10, false) AS fires, soc AS val FROM t
  UNION ALL SELECT vehicle_id, id, timestamp_ms, 'OVERCHARGING', coalesce(soc > 98 AND cur < 0, false), cur FROM t
  UNION ALL SELECT vehicle_id, id, timestamp_ms, 'OVERHEATING', coalesce(temp > 50, false), temp FROM t
  UNION ALL SELECT vehicle_id, id, timestamp_ms, 'VOLTAGE_OUT_OF_RANGE', coalesce(volt < 44 OR volt > 58, false), volt FROM t),
r AS (
  SELECT *, sum(CASE WHEN fires THEN 0 ELSE 1 END) OVER (
    PARTITION BY vehicle_id, alert_type ORDER BY timestamp_ms, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM f)
SELECT vehicle_id, alert_type, first(id ORDER BY timestamp_ms, id) AS start_id, min(timestamp_ms) AS start_ms,
  max(timestamp_ms) AS end_ms, count(*) AS samples, min(val) AS min_value, max(val) AS max_value
FROM r WHERE fires GROUP BY vehicle_id, alert_type, run
"""

SENSOR_OFFLINE_EPISODES_SQL = """
WITH t AS (
  SELECT id, timestamp_ms, vehicle_id, battery_temp IS NULL OR isnan(battery_temp) AS silent FROM telemetry),
r AS (
  SELECT *, sum(CASE WHEN silent THEN 0 ELSE 1 END) OVER (
    PARTITION BY vehicle_id ORDER BY timestamp_ms, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM t)
SELECT vehicle_id, first(id ORDER BY timestamp_ms, id) AS start_id, min(timestamp_ms) AS start_ms,
  max(timestamp_ms) AS end_ms, count(*) AS samples, count(*) - 9 AS alerts
FROM r WHERE silent GROUP BY vehicle_id, run HAVING count(*) >= 10
"""

ALERT_COUNTS_SQL = f"""
SELECT alert_type, vehicle_id, count(*) AS alert_count FROM ({ALERTS_LOG_SQL}) GROUP BY ALL
"""

ALERT_RECURRENCE_SQL = f"""
WITH e AS (
  SELECT vehicle_id, alert_type, start_id, start_ms, end_ms FROM ({ALERT_EPISODES_SQL})
  UNION ALL SELECT vehicle_id, 'SENSOR_OFFLINE', start_id, start_ms, end_ms FROM ({SENSOR_OFFLINE_EPISODES_SQL})),
g AS (SELECT *, (start_ms - lag(end_ms) OVER (PARTITION BY vehicle_id, alert_type ORDER BY start_ms, start_id)) / 3600000.0 AS gap FROM e)
SELECT vehicle_id, alert_type, count(*) AS episodes, min(start_ms) AS first_start_ms, max(end_ms) AS last_end_ms,
  min(gap) AS min_gap_h, median(gap) AS median_gap_h, avg(gap) AS mean_gap_h, max(gap) AS max_gap_h
FROM g GROUP BY vehicle_id, alert_type
"""

ALERT_LEDGER_SQL = f"""
WITH r AS (
  SELECT vehicle_id, timestamp_ms, alert_type, 1 AS s, 0 AS n, created_at FROM alerts
  UNION ALL SELECT vehicle_id, timestamp_ms, alert_type, 0, 1, NULL FROM ({ALERTS_LOG_SQL})),
g AS (SELECT vehicle_id, timestamp_ms, alert_type, CAST(sum(s) AS BIGINT) AS stored_rows, CAST(sum(n) AS BIGINT) AS new_rows,
             min(created_at) AS first_stored_at FROM r GROUP BY ALL)
SELECT *, CASE WHEN stored_rows = 0 THEN 'NEW' WHEN new_rows = 0 THEN 'WITHDRAWN' ELSE 'HELD' END AS status FROM g
"""
