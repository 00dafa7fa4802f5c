"""What packs and chargers do over their life: real capacity, charging power
by state of charge, depth of cycling, the fleet's charging load, energy per
kilometre by odometer, remaining range and internal resistance.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ampwise.functions.columns import (
    CHARGE_BELOW,
    DISCHARGE_ABOVE,
    KWH_DIVISOR,
    interval_kwh,
    nan_to_null,
    power_w,
    ratio_or_inf,
    utc_day,
)
from ampwise.operators.energy import ORDER, daily_energy_by_vehicle, sample_intervals
from ampwise.operators.sequence import BUCKET, ordered_scan, resolve_hot, with_bucket
from ampwise.sources.tables import clean_metrics

MAX_GAP_MS = 600_000
DEPTH_STEP, DEPTHS = 10, 10


def usable_samples(telemetry: DataFrame) -> DataFrame:
    """Samples with a state of charge from 0 to 100, a voltage and a current, and their power."""
    t = clean_metrics(telemetry, ["soc", "battery_voltage", "current"])
    t = t.where(F.col("soc").between(0, 100) & F.col("battery_voltage").isNotNull() & F.col("current").isNotNull())
    return t.withColumn("power_w", power_w("battery_voltage", "current"))


def capacity_estimate(telemetry: DataFrame, min_gain: float = 10.0, max_gap_ms: int = MAX_GAP_MS,
                      hot: Sequence | None = None, **kw) -> DataFrame:
    """Energy taken per point of state of charge, scaled to a full pack, for each vehicle.

    A charge is a run of consecutive usable samples that draw current, none more
    than ``max_gap_ms`` after the one before; those that gain less than
    ``min_gain`` points say too little and don't count."""
    t = usable_samples(telemetry).select("vehicle_id", *ORDER, "soc", "current", "power_w")
    hot = resolve_hot(t, hot, kw)
    t = ordered_scan(t, "vehicle_id", ORDER, lags=("timestamp_ms", "current", "power_w"), hot=hot, **kw)
    gap = F.col("timestamp_ms") - F.col("prev_timestamp_ms")
    goes_on = F.coalesce((F.col("prev_current") < CHARGE_BELOW) & (gap <= max_gap_ms), F.lit(False))
    charging = t.where(F.col("current") < CHARGE_BELOW).select(
        "vehicle_id", *ORDER, "soc", goes_on.alias("goes_on"),
        F.when(goes_on, interval_kwh("power_w", "prev_power_w", gap)).otherwise(0.0).alias("kwh_term"))
    charging = ordered_scan(charging, "vehicle_id", ORDER, counts={"charge": ~F.col("goes_on")}, hot=hot, **kw)
    order = F.struct(*ORDER)
    charges = charging.groupBy("vehicle_id", "charge").agg(
        (F.max_by("soc", order) - F.min_by("soc", order)).alias("gain"), F.sum("kwh_term").alias("kwh_term"))
    totals = charges.where(F.col("gain") >= min_gain).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("charges"), F.sum("gain").alias("soc_gained"),
        (F.sum("kwh_term") / F.lit(KWH_DIVISOR)).alias("energy_kwh"))
    return totals.withColumn("capacity_kwh", F.lit(100.0) * F.col("energy_kwh") / F.col("soc_gained"))


def charge_power_curve(telemetry: DataFrame, band_width: int = 10) -> DataFrame:
    """Charging power of the whole fleet by band of state of charge.

    The 95th percentile is exact without sorting a band: counts by whole watt
    (combined in every task) tell which watt holds it, and only the distinct powers
    within that watt are ranked."""
    t = usable_samples(telemetry).where(F.col("current") < CHARGE_BELOW)
    band = F.least(F.floor(F.col("soc") / band_width) * band_width, F.lit(100 - band_width)).cast("bigint")
    t = t.select(band.alias("band_from"), F.floor("power_w").alias("watt"), "power_w", "vehicle_id")
    watts = t.groupBy("band_from", "watt").agg(
        F.count(F.lit(1)).alias("n"), F.sum("power_w").alias("total"), F.max("power_w").alias("top"))
    by_watt = Window.partitionBy("band_from").orderBy("watt")
    watts = watts.withColumns({"upto": F.sum("n").over(by_watt), "samples": F.sum("n").over(Window.partitionBy("band_from"))})
    enough = F.col("upto") * 20 >= F.col("samples") * 19
    bands = watts.groupBy("band_from").agg(
        F.sum("n").alias("samples"), (F.sum("total") / F.sum("n")).alias("avg_power_w"), F.max("top").alias("max_power_w"),
        F.min(F.when(enough, F.struct("watt", (F.col("upto") - F.col("n")).alias("below")))).alias("at"))
    bands = bands.select("*", "at.watt", "at.below").drop("at")
    # At most 100 bands.
    inside = t.join(F.broadcast(bands.select("band_from", "watt", "below", "samples")), ["band_from", "watt"])
    inside = inside.groupBy("band_from", "below", "samples", "power_w").agg(F.count(F.lit(1)).alias("n"))
    upto = F.col("below") + F.sum("n").over(Window.partitionBy("band_from").orderBy("power_w"))
    p95 = inside.withColumn("upto", upto).where(enough).groupBy("band_from").agg(F.min("power_w").alias("p95_power_w"))
    vehicles = t.groupBy("band_from").agg(F.countDistinct("vehicle_id").alias("vehicles"))
    return bands.join(p95, "band_from").join(vehicles, "band_from").select(
        "band_from", (F.col("band_from") + band_width).alias("band_to"), "vehicles", "samples",
        "avg_power_w", "p95_power_w", "max_power_w")


def count_cycles(values: np.ndarray) -> tuple[np.ndarray, list[float]]:
    """Four-point rainflow counting: the depths of all closed cycles, and the turning points left.

    What is left of consecutive parts can be joined and counted again: that
    finds the same cycles as counting the whole series at once."""
    values = values[np.append(True, values[1:] != values[:-1])]
    rising = np.diff(values) > 0
    turns = values[np.concatenate([[True], rising[1:] != rising[:-1], [True]])] if len(values) > 1 else values
    depths, left = [], []
    for d in turns.tolist():
        left.append(d)
        while len(left) > 3:
            a, b, c, d = left[-4:]
            if abs(b - c) > abs(a - b) or abs(b - c) > abs(c - d):
                break
            depths.append(abs(b - c))
            left[-3:] = [d]
    return np.array(depths), left


def _by_depth(depths: np.ndarray, weight: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Number of cycles and their summed depth for each step of depth."""
    step = np.minimum(depths // DEPTH_STEP, DEPTHS - 1).astype(int)
    return weight * np.bincount(step, minlength=DEPTHS), weight * np.bincount(step, depths, DEPTHS)


def cycle_depths(telemetry: DataFrame, hot: Sequence | None = None, **kw) -> DataFrame:
    """Charge cycles of each vehicle by depth, small ones nested in large ones included.

    Every bucket of a vehicle's series (a day, or an equal part of a busy
    vehicle's rows) is counted by itself; the few turning points left of each are
    then joined by vehicle and counted to the end. What never closes is half a cycle."""
    t = clean_metrics(telemetry, ["soc"]).where(F.col("soc").between(0, 100)).select("vehicle_id", *ORDER, "soc")
    t = with_bucket(t, "vehicle_id", ORDER, hot, **kw)

    def part(rows: pd.DataFrame) -> pd.DataFrame:
        depths, left = count_cycles(rows.sort_values(list(ORDER))["soc"].to_numpy())
        n, total = _by_depth(depths)
        return pd.DataFrame({"vehicle_id": rows["vehicle_id"].iloc[:1], BUCKET: rows[BUCKET].iloc[:1],
                             "turns": [left], "n": [n.tolist()], "total": [total.tolist()]})

    def whole(parts: pd.DataFrame) -> pd.DataFrame:
        depths, left = count_cycles(np.concatenate(parts.sort_values(BUCKET)["turns"].to_list()))
        found = [_by_depth(depths), _by_depth(np.abs(np.diff(left)), 0.5)]
        n = sum(f[0] for f in found) + np.sum(parts["n"].to_list(), axis=0)
        total = sum(f[1] for f in found) + np.sum(parts["total"].to_list(), axis=0)
        used = np.flatnonzero(n)
        return pd.DataFrame({"vehicle_id": parts["vehicle_id"].iloc[0], "depth_from": used * DEPTH_STEP,
                             "cycles": n[used], "full_equivalents": total[used] / 100})

    parts = t.groupBy("vehicle_id", BUCKET).applyInPandas(
        part, f"vehicle_id string, {BUCKET} bigint, turns array<double>, n array<double>, total array<double>")
    return parts.groupBy("vehicle_id").applyInPandas(
        whole, "vehicle_id string, depth_from bigint, cycles double, full_equivalents double")


def peak_charging_load(telemetry: DataFrame, max_gap_ms: int = MAX_GAP_MS, hot: Sequence | None = None, **kw) -> DataFrame:
    """Most vehicles charging at once and highest total charging power on each UTC day.

    Intervals are cut at the edges of ten-minute blocks, so each block starts
    from nothing and is swept by itself; starts and ends within one millisecond are
    added up first, which bounds a block at 600,000 rows for any fleet."""
    iv = sample_intervals(telemetry, hot=hot, **kw)
    iv = iv.where((F.col("state") == "CHARGING") & (F.col("dt_ms") > 0) & (F.col("dt_ms") <= max_gap_ms))
    load = F.coalesce((F.col("power_w") + F.col("prev_power_w")) / 2, F.lit(0.0))
    size = F.lit(MAX_GAP_MS)
    first, last = F.floor(F.col("prev_ts_ms") / size), F.floor((F.col("timestamp_ms") - 1) / size)
    cut = iv.select("prev_ts_ms", "timestamp_ms", load.alias("load"), F.explode(F.sequence(first, last)).alias("block"))
    start, end = F.greatest("prev_ts_ms", F.col("block") * size), F.col("timestamp_ms")
    edges = F.array(F.struct(start.alias("ms"), F.lit(1).alias("vehicles"), F.col("load").alias("load")),
                    F.struct(end.alias("ms"), F.lit(-1).alias("vehicles"), (-F.col("load")).alias("load")))
    # An end beyond the block needs no edge.
    edges = cut.select("block", F.inline(edges)).where(F.col("ms") < (F.col("block") + 1) * size)
    edges = edges.groupBy("block", "ms").agg(F.sum("vehicles").alias("vehicles"), F.sum("load").alias("load"))
    sweep = Window.partitionBy("block").orderBy("ms")
    now = edges.select("ms", F.sum("vehicles").over(sweep).alias("vehicles"), F.sum("load").over(sweep).alias("load"))
    days = now.where("vehicles > 0").groupBy(utc_day("ms").alias("day")).agg(
        F.max(F.struct("vehicles", (-F.col("ms")).alias("back"))).alias("peak"), F.max("load").alias("load"))
    return days.select("day", F.col("peak.vehicles").alias("peak_vehicles"), (-F.col("peak.back")).alias("peak_from_ms"),
                       (F.col("load") / 1000).alias("peak_load_kw"))


def odometer_efficiency(telemetry: DataFrame, odometer: DataFrame, hot: Sequence | None = None, **kw) -> DataFrame:
    """Discharged energy per kilometre for each vehicle and UTC day, with distances from
    the odometer: each reading adds what it gained over the one before, and a fall adds 0."""
    km = odometer.withColumn("odometer_km", nan_to_null("odometer_km")).where("odometer_km > 0")
    km = ordered_scan(km.select("vehicle_id", *ORDER, "odometer_km"), "vehicle_id", ORDER, lags=("odometer_km",))
    driven = km.where("prev_odometer_km IS NOT NULL").groupBy("vehicle_id", utc_day("timestamp_ms").alias("day")).agg(
        F.sum(F.greatest(F.col("odometer_km") - F.col("prev_odometer_km"), F.lit(0.0))).alias("distance_km"))
    energy = daily_energy_by_vehicle(telemetry, hot=hot, **kw).select(
        "vehicle_id", "day", F.col("energy_discharged_kwh").alias("discharge_kwh"))
    return energy.join(driven, ["vehicle_id", "day"], "left").withColumn(
        "kwh_per_km", ratio_or_inf("discharge_kwh", "distance_km"))


def odometer_at(moments: DataFrame, odometer: DataFrame, hot: Sequence | None = None, **kw) -> DataFrame:
    """``moments`` (vehicle_id, timestamp_ms and more) with ``km``: the odometer then, on the straight
    line between the vehicle's readings around it; NULL before its first and after its last.

    Each reading learns its successor in a backward scan; then readings and
    moments are merged into one ordered scan that carries the last reading forward."""
    km = odometer.withColumn("odometer_km", nan_to_null("odometer_km")).where("odometer_km > 0")
    # Of several readings at one time the last stored one counts.
    km = km.groupBy("vehicle_id", "timestamp_ms").agg(F.max_by("odometer_km", "id").alias("km"))
    km = km.withColumn("back", -F.col("timestamp_ms"))
    km = ordered_scan(km, "vehicle_id", ("back",), lags=("timestamp_ms", "km"), hot=hot, **kw)
    reading = F.struct(F.col("timestamp_ms").alias("ms"), "km", F.col("prev_timestamp_ms").alias("next_ms"), F.col("prev_km").alias("next_km"))
    rest = F.struct(*[c for c in moments.columns if c not in ("vehicle_id", "timestamp_ms")])
    both = km.select("vehicle_id", "timestamp_ms", F.lit(0).alias("kind"), reading.alias("reading")).unionByName(
        moments.select("vehicle_id", "timestamp_ms", F.lit(1).alias("kind"), rest.alias("moment")), allowMissingColumns=True)
    both = ordered_scan(both, "vehicle_id", ("timestamp_ms", "kind"), maxes={"last": F.col("reading")}, hot=hot, **kw)
    since, last = F.col("timestamp_ms") - F.col("last.ms"), F.col("last")
    slope = (last["next_km"] - last["km"]) / (last["next_ms"] - last["ms"])
    at = F.when(since == 0, last["km"]).otherwise(last["km"] + slope * since)
    return both.where("kind = 1").select("vehicle_id", "timestamp_ms", "moment.*", at.alias("km"))


def remaining_range(telemetry: DataFrame, odometer: DataFrame, max_gap_ms: int = MAX_GAP_MS,
                    hot: Sequence | None = None, **kw) -> DataFrame:
    """Kilometres that each vehicle's present charge will last, at the distance it has driven per
    point of state of charge.

    A drive is a run of consecutive usable samples that discharge, none more than
    ``max_gap_ms`` after the one before. It counts if odometer readings surround its start and its end."""
    t = usable_samples(telemetry).select("vehicle_id", *ORDER, "soc", "current")
    hot = resolve_hot(t, hot, kw)
    latest = t.groupBy("vehicle_id").agg(F.max_by("soc", F.struct(*ORDER)).alias("soc"))
    t = ordered_scan(t, "vehicle_id", ORDER, lags=("timestamp_ms", "current"), hot=hot, **kw)
    gap = F.col("timestamp_ms") - F.col("prev_timestamp_ms")
    goes_on = F.coalesce((F.col("prev_current") > DISCHARGE_ABOVE) & (gap <= max_gap_ms), F.lit(False))
    driving = t.where(F.col("current") > DISCHARGE_ABOVE).select("vehicle_id", *ORDER, "soc", goes_on.alias("goes_on"))
    driving = ordered_scan(driving, "vehicle_id", ORDER, counts={"drive": ~F.col("goes_on")}, hot=hot, **kw)
    order = F.struct(*ORDER)
    drives = driving.groupBy("vehicle_id", "drive").agg(
        (F.min_by("soc", order) - F.max_by("soc", order)).alias("used"),
        F.array(F.min("timestamp_ms"), F.max("timestamp_ms")).alias("times"))
    ends = drives.select("vehicle_id", "drive", "used", F.posexplode("times").alias("end", "timestamp_ms"))
    ends = odometer_at(ends, odometer)
    drives = ends.groupBy("vehicle_id", "drive").agg(
        F.max("used").alias("used"), (F.max(F.when(F.col("end") == 1, F.col("km"))) - F.max(F.when(F.col("end") == 0, F.col("km")))).alias("km"))
    # Summed as decimals: what rounding leaves of uses and gains that cancel out is no use.
    totals = drives.where("km IS NOT NULL").groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("drives"), F.sum(F.col("used").cast("decimal(18,9)")).cast("double").alias("soc_used"),
        F.sum("km").alias("distance_km"))
    reach = F.when(F.col("soc_used") > 0, F.col("soc") * F.col("distance_km") / F.col("soc_used"))
    return totals.join(latest, "vehicle_id").select("vehicle_id", "drives", "soc_used", "distance_km", "soc", reach.alias("range_km"))


def internal_resistance(telemetry: DataFrame, min_jump_a: float = 10.0, max_gap_ms: int = 60_000,
                        hot: Sequence | None = None, **kw) -> DataFrame:
    """Each battery's internal resistance by month, in milliohms: the least-squares slope of the
    voltage's answers to jumps in current between neighbouring samples. It rises as a pack ages."""
    t = clean_metrics(telemetry, ["battery_voltage", "current"]).select("vehicle_id", *ORDER, "battery_voltage", "current")
    t = t.where("battery_voltage IS NOT NULL AND current IS NOT NULL")
    t = ordered_scan(t, "vehicle_id", ORDER, lags=("timestamp_ms", "battery_voltage", "current"), hot=hot, share_shuffle=True, **kw)
    amps, volts = F.col("current") - F.col("prev_current"), F.col("battery_voltage") - F.col("prev_battery_voltage")
    near = F.col("timestamp_ms") - F.col("prev_timestamp_ms") <= max_gap_ms
    jumps = t.where(near & (F.abs(amps) >= min_jump_a))
    return jumps.groupBy("vehicle_id", F.trunc(utc_day("timestamp_ms"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("jumps"), (F.lit(-1000.0) * F.sum(volts * amps) / F.sum(amps * amps)).alias("resistance_mohm"))


# Reference SQL (DuckDB dialect) over views named like the stored tables; the
# tests compare the DataFrame results with it.

_USABLE_SQL = """
SELECT vehicle_id, id, timestamp_ms, soc, "current" AS c, battery_voltage * abs("current") AS p FROM telemetry
WHERE soc BETWEEN 0 AND 100 AND NOT isnan(soc) AND NOT isnan(battery_voltage) AND NOT isnan("current")
"""

CAPACITY_SQL = f"""
WITH u AS ({_USABLE_SQL}),
l AS (SELECT *, lag(c) OVER w AS pc, lag(p) OVER w AS pp, timestamp_ms - lag(timestamp_ms) OVER w AS d
      FROM u WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp_ms, id)),
g AS (SELECT *, coalesce(pc < -0.5 AND d <= 600000, false) AS goes_on FROM l WHERE c < -0.5),
r AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY vehicle_id ORDER BY timestamp_ms, id
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS charge FROM g),
s AS (SELECT vehicle_id, last(soc ORDER BY timestamp_ms, id) - first(soc ORDER BY timestamp_ms, id) AS gain,
             sum(CASE WHEN goes_on THEN (p + pp) * d ELSE 0 END) / 7200000000.0 AS kwh
      FROM r GROUP BY vehicle_id, charge)
SELECT vehicle_id, count(*) AS charges, sum(gain) AS soc_gained, sum(kwh) AS energy_kwh, 100 * sum(kwh) / sum(gain) AS capacity_kwh
FROM s WHERE gain >= 10 GROUP BY vehicle_id
"""

CHARGE_POWER_SQL = f"""
WITH b AS (SELECT *, CAST(least(floor(soc / 10) * 10, 90) AS BIGINT) AS band_from FROM ({_USABLE_SQL}) WHERE c < -0.5)
SELECT band_from, band_from + 10 AS band_to, count(DISTINCT vehicle_id) AS vehicles, count(*) AS samples,
  avg(p) AS avg_power_w, quantile_disc(p, 0.95) AS p95_power_w, max(p) AS max_power_w
FROM b GROUP BY band_from
"""

ODOMETER_EFFICIENCY_SQL = """
WITH s AS (
  SELECT vehicle_id, id, timestamp_ms, CASE WHEN NOT isnan("current") THEN "current" END AS c,
    CASE WHEN NOT isnan(battery_voltage) AND NOT isnan("current") THEN battery_voltage * abs("current") END AS p FROM telemetry),
i AS (SELECT *, (p + lag(p) OVER w) * (timestamp_ms - lag(timestamp_ms) OVER w) AS term
      FROM s WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp_ms, id)),
e AS (SELECT vehicle_id, CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS day,
             coalesce(sum(term) FILTER (c > 0.5), 0) / 7200000000.0 AS discharge_kwh FROM i GROUP BY ALL),
o AS (SELECT vehicle_id, timestamp_ms, odometer_km - lag(odometer_km) OVER (PARTITION BY vehicle_id ORDER BY timestamp_ms, id) AS km
      FROM odometer_readings WHERE odometer_km > 0 AND NOT isnan(odometer_km)),
k AS (SELECT vehicle_id, CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS day, sum(greatest(km, 0)) AS distance_km
      FROM o WHERE km IS NOT NULL GROUP BY ALL)
SELECT vehicle_id, day, discharge_kwh, distance_km,
  CASE WHEN distance_km = 0 THEN CASE WHEN discharge_kwh > 0 THEN CAST('inf' AS DOUBLE) END
       ELSE discharge_kwh / distance_km END AS kwh_per_km
FROM e LEFT JOIN k USING (vehicle_id, day)
"""

INTERNAL_RESISTANCE_SQL = """
WITH s AS (SELECT vehicle_id, timestamp_ms, "current" - lag("current") OVER w AS di, battery_voltage - lag(battery_voltage) OVER w AS dv,
             timestamp_ms - lag(timestamp_ms) OVER w AS d
           FROM telemetry WHERE NOT isnan(battery_voltage) AND NOT isnan("current")
           WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp_ms, id))
SELECT vehicle_id, CAST(date_trunc('month', make_timestamp(timestamp_ms * 1000)) AS DATE) AS month, count(*) AS jumps,
  -1000 * sum(dv * di) / sum(di * di) AS resistance_mohm
FROM s WHERE d <= 60000 AND abs(di) >= 10 GROUP BY ALL
"""

REMAINING_RANGE_SQL = f"""
WITH u AS ({_USABLE_SQL}),
l AS (SELECT *, lag(c) OVER w AS pc, timestamp_ms - lag(timestamp_ms) OVER w AS d
      FROM u WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp_ms, id)),
g AS (SELECT *, count(*) FILTER (NOT coalesce(pc > 0.5 AND d <= 600000, false)) OVER (
        PARTITION BY vehicle_id ORDER BY timestamp_ms, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS drive FROM l WHERE c > 0.5),
r AS (SELECT vehicle_id, drive, first(soc ORDER BY timestamp_ms, id) - last(soc ORDER BY timestamp_ms, id) AS used,
        min(timestamp_ms) AS a, max(timestamp_ms) AS b FROM g GROUP BY ALL),
o AS (SELECT vehicle_id, timestamp_ms AS ms, arg_max(odometer_km, id) AS km FROM odometer_readings
      WHERE odometer_km > 0 AND NOT isnan(odometer_km) GROUP BY ALL),
n AS (SELECT *, lead(ms) OVER w AS ms2, lead(km) OVER w AS km2 FROM o WINDOW w AS (PARTITION BY vehicle_id ORDER BY ms)),
k AS (SELECT r.*, CASE WHEN r.a = x.ms THEN x.km ELSE x.km + (x.km2 - x.km) * (r.a - x.ms) / (x.ms2 - x.ms) END AS ka,
        CASE WHEN r.b = y.ms THEN y.km ELSE y.km + (y.km2 - y.km) * (r.b - y.ms) / (y.ms2 - y.ms) END AS kb
      FROM r ASOF JOIN n x ON r.vehicle_id = x.vehicle_id AND r.a >= x.ms ASOF JOIN n y ON r.vehicle_id = y.vehicle_id AND r.b >= y.ms),
t AS (SELECT vehicle_id, count(*) AS drives, CAST(sum(CAST(used AS DECIMAL(18, 9))) AS DOUBLE) AS soc_used, sum(kb - ka) AS distance_km
      FROM k WHERE ka IS NOT NULL AND kb IS NOT NULL GROUP BY vehicle_id),
e AS (SELECT vehicle_id, last(soc ORDER BY timestamp_ms, id) AS soc FROM u GROUP BY vehicle_id)
SELECT *, CASE WHEN soc_used > 0 THEN soc * distance_km / soc_used END AS range_km FROM t JOIN e USING (vehicle_id)
"""
