"""Data-quality views of the stores: missing and out-of-bounds values,
repeated snapshots, late arrivals, and approximate distributions.

All of these are single-pass aggregations that combine partially on each
task, so a busy vehicle or day never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ampwise import schemas
from ampwise.functions.columns import charge_state, nan_to_null, power_w, utc_day
from ampwise.sources.tables import clean_metrics

# Physically plausible ranges, bounds included as valid.
METRIC_BOUNDS = {
    "soc": (0.0, 100.0),
    "soh": (0.0, 100.0),
    "battery_voltage": (0.0, 100.0),
    "current": (-500.0, 500.0),
    "battery_temp": (-30.0, 90.0),
    "charge_cycle": (0.0, 100_000.0),
}

READING_KEY = ["vehicle_id", "timestamp_ms", *schemas.METRICS]


def data_quality_profile(telemetry: DataFrame) -> DataFrame:
    """One row per metric; computed as one wide aggregate, then unpivoted."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m, (lo, hi) in METRIC_BOUNDS.items():
        v = nan_to_null(m)
        aggs += [
            F.count_if(F.col(m).isNull()).alias(f"{m}__nulls"),
            F.count_if(F.isnan(m)).alias(f"{m}__nans"),
            F.min(v).alias(f"{m}__min"),
            F.max(v).alias(f"{m}__max"),
            F.count_if((v < lo) | (v > hi)).alias(f"{m}__oob"),
        ]
    wide = telemetry.agg(*aggs)
    per_metric = F.array(*[
        F.struct(
            F.lit(m).alias("metric"), F.col("rows").alias("rows"),
            F.col(f"{m}__nulls").alias("nulls"), F.col(f"{m}__nans").alias("nans"),
            F.col(f"{m}__min").alias("min_value"), F.col(f"{m}__max").alias("max_value"),
            F.col(f"{m}__oob").alias("out_of_bounds"),
        )
        for m in METRIC_BOUNDS
    ])
    return wide.select(F.inline(per_metric))


def distance_quality(distance: DataFrame, max_km: float = 2000.0) -> DataFrame:
    """Per vehicle: missing, zero, negative and over-``max_km`` distances and the largest valid
    one."""
    km = F.col("distance_km")
    valid = nan_to_null(km)
    return distance.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(km.isNull() | F.isnan(km)).alias("null_km"),
        F.count_if(km == 0).alias("zero_km"),
        F.count_if(km < 0).alias("negative_km"),
        F.count_if((km > max_km) & ~F.isnan(km)).alias("over_2000_km"),
        F.max(F.when((valid >= 0) & (valid <= max_km), valid)).alias("max_valid_km"),
    )


def _reading_groups(telemetry: DataFrame) -> DataFrame:
    """Match groups of identical readings. Grouping compares NULL with NULL
    and NaN with NaN as equal, which is the matching rule wanted here."""
    return telemetry.groupBy(*READING_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id")
    )


def repeated_snapshots(telemetry: DataFrame) -> DataFrame:
    """Per vehicle: rows, distinct readings, repeated rows and the largest group of identical
    readings."""
    g = _reading_groups(telemetry)
    return g.groupBy("vehicle_id").agg(
        F.sum("n").cast("bigint").alias("samples"),
        F.count(F.lit(1)).alias("distinct_readings"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.max("n").alias("longest_group"),
    )


def dedup_telemetry(telemetry: DataFrame) -> DataFrame:
    """Each distinct reading once: the stored copy with the smallest id."""
    keep = _reading_groups(telemetry).select(F.col("first_id").alias("id"))
    return telemetry.join(keep, "id", "left_semi")


def late_arrival_report(telemetry: DataFrame, late_after_h: float = 1.0) -> DataFrame:
    """Per event day: rows, rows stored more than ``late_after_h`` after their reading, longest
    delay."""
    delay_h = (F.unix_micros("created_at") - F.col("timestamp_ms") * F.lit(1000)) / F.lit(3_600_000_000.0)
    t = telemetry.withColumn("_delay", delay_h)
    return t.groupBy(utc_day("timestamp_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > late_after_h).alias("late_rows"),
        F.max("_delay").alias("max_delay_h"),
    )


def approx_temp_percentiles(telemetry: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-vehicle temperature quantiles from mergeable sketches (rank error
    about 1 / accuracy), so a busy vehicle costs bounded memory per task."""
    t = telemetry.select("vehicle_id", nan_to_null("battery_temp").alias("temp")).where(F.col("temp").isNotNull())
    q = F.percentile_approx("temp", [0.5, 0.95, 0.99], accuracy)
    g = t.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return g.select("vehicle_id", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99"))


def approx_daily_active_vehicles(telemetry: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per UTC day (relative error ``rsd``)."""
    return telemetry.groupBy(utc_day("timestamp_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.approx_count_distinct("vehicle_id", rsd).alias("active_vehicles"),
    )


def approx_power_quantiles_by_state(telemetry: DataFrame, accuracy: int = 20_000) -> DataFrame:
    """Approximate power quantiles per charge state from mergeable sketches."""
    t = clean_metrics(telemetry, ["battery_voltage", "current"])
    t = t.select(charge_state("current").alias("state"), power_w("battery_voltage", "current").alias("p"))
    t = t.where(F.col("p").isNotNull())
    q = F.percentile_approx("p", [0.1, 0.5, 0.9, 0.99], accuracy)
    g = t.groupBy("state").agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
    return g.select("state", "samples", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90", "p99"])])


def per_vehicle_sample(telemetry: DataFrame, k: int = 100, seed: int = 7) -> DataFrame:
    """Up to k rows per vehicle, each row equally likely, reproducible by seed.

    Each row gets a seeded hash of its id, and a vehicle keeps its k smallest.
    Spark trims every task to k rows per vehicle before the shuffle, so a busy
    vehicle costs no more than k rows a task."""
    u = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(2 ** 53))
    ranked = telemetry.withColumn("_rank", F.row_number().over(Window.partitionBy("vehicle_id").orderBy(u, "id")))
    return ranked.where(F.col("_rank") <= k).select(*schemas.TELEMETRY_COLUMNS)


def registration(vehicle_id: str) -> Column:
    """A registration without outer blanks and lower-case letters."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.trim(vehicle_id), letters, letters.upper())


def vehicle_spellings(telemetry: DataFrame, distance: DataFrame) -> DataFrame:
    """Registrations stored under several spellings (outer blanks, lower-case letters), one row per
    spelling with the rows stored under it. Both tables are counted before anything is joined."""
    counts = [df.groupBy("vehicle_id").agg(F.count_if(F.lit(t)).alias("telemetry_rows"), F.count_if(F.lit(not t)).alias("distance_rows"))
              for df, t in ((telemetry, True), (distance, False))]
    each = counts[0].union(counts[1]).groupBy("vehicle_id").agg(F.sum("telemetry_rows").alias("telemetry_rows"), F.sum("distance_rows").alias("distance_rows"))
    each = each.withColumn("registration", registration("vehicle_id"))
    several = each.groupBy("registration").agg(F.count("*").alias("spellings")).where(F.col("spellings") > 1)
    return each.join(several, "registration").select("vehicle_id", "registration", "spellings", "telemetry_rows", "distance_rows")


# Reference SQL (DuckDB dialect) over views named like the stored tables; the
# tests compare the DataFrame results with it.

DISTANCE_QUALITY_SQL = """
SELECT vehicle_id, count(*) AS rows,
  count(*) FILTER (WHERE distance_km IS NULL OR isnan(distance_km)) AS null_km,
  count(*) FILTER (WHERE distance_km = 0) AS zero_km,
  count(*) FILTER (WHERE distance_km < 0) AS negative_km,
  count(*) FILTER (WHERE distance_km > 2000 AND NOT isnan(distance_km)) AS over_2000_km,
  max(distance_km) FILTER (WHERE distance_km >= 0 AND distance_km <= 2000) AS max_valid_km
FROM distance_travelled GROUP BY vehicle_id
"""

REPEATED_SNAPSHOTS_SQL = """
WITH g AS (
  SELECT vehicle_id, count(*) AS c FROM telemetry
  GROUP BY vehicle_id, timestamp_ms, soc, soh, battery_voltage, "current", battery_temp, charge_cycle)
SELECT vehicle_id, sum(c) AS samples, count(*) AS distinct_readings, sum(c) - count(*) AS repeated_rows,
  max(c) AS longest_group
FROM g GROUP BY vehicle_id
"""

LATE_ARRIVAL_SQL = """
WITH t AS (
  SELECT timestamp_ms, (epoch_us(created_at) - timestamp_ms * 1000) / 3600000000.0 AS delay_h FROM telemetry)
SELECT CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (WHERE delay_h > 1) AS late_rows, max(delay_h) AS max_delay_h
FROM t GROUP BY ALL
"""

DATA_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{m}' AS metric, count(*) AS rows, count(*) - count("{m}") AS nulls,
  count(*) FILTER (WHERE isnan("{m}")) AS nans,
  min("{m}") FILTER (WHERE NOT isnan("{m}")) AS min_value, max("{m}") FILTER (WHERE NOT isnan("{m}")) AS max_value,
  count(*) FILTER (WHERE NOT isnan("{m}") AND ("{m}" < {lo} OR "{m}" > {hi})) AS out_of_bounds
FROM telemetry"""
    for m, (lo, hi) in METRIC_BOUNDS.items()
)

TYPED_TELEMETRY_SQL = """
SELECT id, timestamp_ms, make_timestamp(timestamp_ms * 1000) AS "timestamp", vehicle_id,
  CASE WHEN NOT isnan(soc) THEN soc END AS soc,
  CASE WHEN NOT isnan(soh) THEN soh END AS soh,
  CASE WHEN NOT isnan(battery_voltage) THEN battery_voltage END AS battery_voltage,
  CASE WHEN NOT isnan("current") THEN "current" END AS "current",
  CASE WHEN NOT isnan(battery_temp) THEN battery_temp END AS battery_temp,
  CASE WHEN NOT isnan(charge_cycle) THEN charge_cycle END AS charge_cycle,
  created_at
FROM telemetry
"""

VEHICLE_SPELLINGS_SQL = """
WITH u AS (SELECT vehicle_id, 1 AS t, 0 AS d FROM telemetry UNION ALL SELECT vehicle_id, 0, 1 FROM distance_travelled),
c AS (SELECT vehicle_id, upper(trim(vehicle_id, ' ')) AS registration, sum(t) AS telemetry_rows, sum(d) AS distance_rows
  FROM u WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id),
n AS (SELECT *, count(*) OVER (PARTITION BY registration) AS spellings FROM c)
SELECT vehicle_id, registration, spellings, telemetry_rows, distance_rows FROM n WHERE spellings > 1
"""
