"""Vehicles whose history is split over several spellings of their registration, made whole."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampwise.operators.energy import vehicle_energy
from ampwise.operators.quality import registration
from ampwise.sources.tables import read_telemetry, table_path

TABLES = ("telemetry", "distance_travelled", "odometer_readings", "alerts")


def merge_spellings(spark: SparkSession, data_dir: str, new_dir: str) -> DataFrame:
    """Writes the stored tables to ``new_dir`` with each vehicle under its registration, and shows how
    the energy figures of those that had several spellings change: intervals now
    run between samples that lay in different series before."""
    counts = []
    for name in TABLES:
        old = spark.read.parquet(table_path(data_dir, name))
        old.withColumn("vehicle_id", registration("vehicle_id")).write.parquet(table_path(new_dir, name))
        counts.append(old.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("rows")))
    name = registration("vehicle_id")
    each = reduce(DataFrame.unionByName, counts).groupBy("vehicle_id").agg(F.sum("rows").alias("rows"))
    split = each.groupBy(name.alias("registration")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum(F.when(F.col("vehicle_id") != name, F.col("rows")).otherwise(0)).alias("renamed_rows"))
    out = split.where("spellings > 1")
    for folder, when in ((data_dir, "before"), (new_dir, "after")):
        energy = vehicle_energy(read_telemetry(spark, table_path(folder, "telemetry"))).groupBy(name.alias("registration")).agg(
            F.sum("total_energy_charged_kwh").alias(f"charged_{when}_kwh"), F.sum("total_energy_discharge_kwh").alias(f"discharged_{when}_kwh"))
        out = out.join(energy, "registration", "left")
    figures = [f"{what}_{when}_kwh" for what in ("charged", "discharged") for when in ("before", "after")]
    return out.select("registration", "spellings", "renamed_rows", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in figures])


# Reference SQL (DuckDB dialect) over views named like the stored tables.

_ENERGY_SQL = """
SELECT upper(trim({v}, ' ')) AS registration, sum(e) FILTER (c < -0.5) / 7200000000.0 AS charged, sum(e) FILTER (c > 0.5) / 7200000000.0 AS discharged
FROM (SELECT *, (p + lag(p) OVER w) * (timestamp_ms - lag(timestamp_ms) OVER w) AS e FROM s
      WINDOW w AS (PARTITION BY {v} ORDER BY timestamp_ms, id)) GROUP BY 1
"""

MERGED_SPELLINGS_SQL = f"""
WITH s AS (
  SELECT vehicle_id, upper(trim(vehicle_id, ' ')) AS registration, id, timestamp_ms, CASE WHEN NOT isnan("current") THEN "current" END AS c,
    CASE WHEN NOT isnan(battery_voltage) AND NOT isnan("current") THEN battery_voltage * abs("current") END AS p FROM telemetry),
u AS (SELECT vehicle_id FROM telemetry UNION ALL SELECT vehicle_id FROM distance_travelled
      UNION ALL SELECT vehicle_id FROM odometer_readings UNION ALL SELECT vehicle_id FROM alerts),
n AS (SELECT upper(trim(vehicle_id, ' ')) AS registration, count(DISTINCT vehicle_id) AS spellings,
        count(*) FILTER (vehicle_id <> upper(trim(vehicle_id, ' '))) AS renamed_rows FROM u GROUP BY 1),
b AS ({_ENERGY_SQL.format(v="vehicle_id")}), a AS ({_ENERGY_SQL.format(v="registration")})
SELECT n.*, coalesce(b.charged, 0) AS charged_before_kwh, coalesce(a.charged, 0) AS charged_after_kwh,
  coalesce(b.discharged, 0) AS discharged_before_kwh, coalesce(a.discharged, 0) AS discharged_after_kwh
FROM n LEFT JOIN b USING (registration) LEFT JOIN a USING (registration) WHERE spellings > 1
"""
