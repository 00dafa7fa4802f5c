"""Readings of all vehicles on one grid of time slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ampwise import schemas
from ampwise.operators.energy import ORDER
from ampwise.sources.tables import clean_metrics

SLOT_MS = 300_000
#: Slots over which a reading holds: an hour, its own slot included.
HOLDS = 12


def telemetry_grid(telemetry: DataFrame, slot_ms: int = SLOT_MS, holds: int = HOLDS) -> DataFrame:
    """A row for each vehicle and slot with samples in the slot or the ``holds`` - 1 before it, with
    the last known value of each metric in that time. ``samples`` counts the slot's own.

    Samples are reduced to one row per vehicle and slot before anything is ordered. So a
    vehicle's series has a bounded number of rows a day, however often it is stored."""
    slot = F.col("timestamp_ms") - F.pmod("timestamp_ms", F.lit(slot_ms))
    order = F.struct(*ORDER)
    slots = clean_metrics(telemetry).groupBy("vehicle_id", slot.alias("slot_ms")).agg(
        F.count(F.lit(1)).alias("samples"), *[F.max_by(m, F.when(F.col(m).isNotNull(), order)).alias(m) for m in schemas.METRICS])
    series = Window.partitionBy("vehicle_id").orderBy("slot_ms")
    last = F.col("slot_ms") + (holds - 1) * slot_ms
    until = F.least(last, F.lead("slot_ms").over(series) - slot_ms)
    rows = slots.withColumn("until", until).withColumn("at", F.explode(F.sequence("slot_ms", "until", F.lit(slot_ms))))
    own = F.col("at") == F.col("slot_ms")
    rows = rows.select("vehicle_id", F.col("at").alias("slot_ms"), F.when(own, F.col("samples")).otherwise(0).alias("samples"),
                       *[F.when(own, F.col(m)).alias(m) for m in schemas.METRICS])
    held = series.rangeBetween(-(holds - 1) * slot_ms, 0)
    return rows.select("vehicle_id", "slot_ms", "samples", *[F.last(m, ignorenulls=True).over(held).alias(m) for m in schemas.METRICS])


# Reference SQL (DuckDB dialect) over a view named like the stored table; the
# tests compare the DataFrame result with it.

_LAST = ", ".join(f"""arg_max("{m}", (timestamp_ms, id)) FILTER (NOT isnan("{m}")) AS "{m}\"""" for m in schemas.METRICS)

TELEMETRY_GRID_SQL = f"""
WITH s AS (SELECT *, unnest(range(12)) AS k, timestamp_ms - ((timestamp_ms % 300000) + 300000) % 300000 AS own FROM telemetry)
SELECT vehicle_id, own + k * 300000 AS slot_ms, count(*) FILTER (k = 0) AS samples, {_LAST}
FROM s GROUP BY ALL
"""
