"""Energy figures: charge state, power, trapezoid integration over each
vehicle's ordered samples, and the per-vehicle summary with kWh per km.

A sample's state is set by its current; each sample after a vehicle's first
closes an interval from the previous sample, and the whole interval (its
trapezoid energy and its length) belongs to the closing sample's state.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ampwise.functions.columns import (
    KWH_DIVISOR,
    MS_PER_HOUR,
    charge_state,
    epoch_ms_to_timestamp,
    interval_kwh,
    power_w,
    ratio_or_inf,
    utc_day,
    utc_hour,
)
from ampwise.operators.sequence import BUCKET, ordered_scan, with_bucket
from ampwise.sources.tables import clean_metrics

ORDER = ("timestamp_ms", "id")
#: Parts of one vehicle's samples that are joined apart.
SALTS = 32
STATES = ("CHARGING", "DISCHARGING", "IDLE")

SUMMARY_COLUMNS = [
    "vehicle_id",
    "total_energy_charged_kwh",
    "total_energy_discharge_kwh",
    "charge_time_h",
    "discharge_time_h",
    "idle_time_h",
    "avg_charge_pow_w",
    "avg_discharge_pow_w",
    "distance_km",
    "energy_effic_kwhpkm",
]


def prepare_telemetry(telemetry: DataFrame) -> DataFrame:
    """Adds state and power_w to cleaned samples (NaN read as NULL)."""
    t = clean_metrics(telemetry)
    return t.withColumns(
        {"state": charge_state("current"), "power_w": power_w("battery_voltage", "current")}
    )


def sample_intervals(telemetry: DataFrame, hot: Sequence | None = None, keep: Sequence[str] | None = None, **kw) -> DataFrame:
    """Per sample: the previous sample's time and power and the interval
    closed by this sample. ``dt_ms`` is 0 on a vehicle's first sample, and
    ``kwh_term`` is (power + previous power) * dt_ms, 0 when a power is NULL. ``keep``
    names the other columns wanted: with no more than these the samples are read once."""
    t = prepare_telemetry(telemetry)
    if keep is not None:
        t = t.select(*ORDER, "vehicle_id", "power_w", *keep)
    t = ordered_scan(t, "vehicle_id", ORDER, lags=("timestamp_ms", "power_w"), hot=hot, share_shuffle=keep is not None, **kw)
    t = t.withColumnRenamed("prev_timestamp_ms", "prev_ts_ms")
    dt = F.col("timestamp_ms") - F.col("prev_ts_ms")
    return t.withColumns(
        {
            "dt_ms": F.coalesce(dt, F.lit(0)),
            "kwh_term": interval_kwh("power_w", "prev_power_w", dt),
        }
    )


def interval_energy(telemetry: DataFrame, hot: Sequence | None = None, **kw) -> DataFrame:
    """The per-sample interval table with the readable columns."""
    iv = sample_intervals(telemetry, hot=hot, keep=["state"], **kw)
    time_diff_s = (F.col("timestamp_ms") - F.col("prev_ts_ms")) / F.lit(1000.0)
    avg_power = (F.col("power_w") + F.col("prev_power_w")) / F.lit(2.0)
    return iv.select(
        "id",
        "vehicle_id",
        "timestamp_ms",
        epoch_ms_to_timestamp("timestamp_ms").alias("timestamp"),
        "state",
        "power_w",
        "prev_ts_ms",
        "prev_power_w",
        time_diff_s.alias("time_diff_s"),
        avg_power.alias("avg_power_w"),
        F.coalesce(avg_power * time_diff_s / F.lit(3600.0), F.lit(0.0)).alias("energy_wh"),
    )


def _state_sum(state: str, value: str):
    return F.sum(F.when(F.col("state") == state, F.col(value)))


def interval_sums(telemetry: DataFrame, by: Mapping[str, Column] | None = None, hot: Sequence | None = None, **kw) -> DataFrame:
    """Sums over the samples of each vehicle, bucket and state, and over each value of ``by``.

    One pass over the samples: those of a bucket are summed where they were sorted,
    and only the first one of a bucket has its interval added afterwards, from the
    last sample of the buckets before. The rows add up over any grouping."""
    by = dict(by or {})
    t = with_bucket(prepare_telemetry(telemetry).withColumns(by), "vehicle_id", ORDER, hot, **kw)
    series = Window.partitionBy("vehicle_id", BUCKET).orderBy(*ORDER)
    t = t.withColumns({"prev_ms": F.lag("timestamp_ms").over(series), "prev_w": F.lag("power_w").over(series),
                       "place": F.row_number().over(series)})
    dt, sample = F.col("timestamp_ms") - F.col("prev_ms"), [*ORDER, "power_w"]
    # Numbers only: Spark sums these up by hash, while structs would have all samples sorted again.
    g = t.groupBy("vehicle_id", BUCKET, *by, "state").agg(
        F.count(F.lit(1)).alias("samples"), F.sum("power_w").alias("power_sum"), F.count("power_w").alias("power_n"),
        F.sum(interval_kwh("power_w", "prev_w", dt)).alias("kwh_term"), F.coalesce(F.sum(dt), F.lit(0)).alias("dt_ms"),
        *[F.max(F.when(F.col("place") == 1, F.col(c))).alias(f"first_{c}") for c in sample],
        *[F.max_by(c, "place").alias(f"last_{c}") for c in sample])
    g = g.withColumn("last", F.struct(*[F.col(f"last_{c}").alias(c) for c in sample]))
    earlier = Window.partitionBy("vehicle_id").orderBy(BUCKET).rangeBetween(Window.unboundedPreceding, -1)
    g = g.withColumn("before", F.max("last").over(earlier))
    dt = F.col("first_timestamp_ms") - F.col("before.timestamp_ms")
    return g.select("vehicle_id", *by, "state", "samples", "power_sum", "power_n",
                    (F.col("kwh_term") + interval_kwh("first_power_w", "before.power_w", dt)).alias("kwh_term"),
                    (F.col("dt_ms") + F.coalesce(dt, F.lit(0))).alias("dt_ms"))


def energy_aggregates() -> list:
    """Energy, state-time and mean-power aggregates over ``interval_sums``: sum first, divide once."""
    def kwh(s):
        return (F.coalesce(_state_sum(s, "kwh_term"), F.lit(0.0)) / F.lit(KWH_DIVISOR))

    def hours(s):
        return F.coalesce(_state_sum(s, "dt_ms"), F.lit(0)).cast("double") / F.lit(float(MS_PER_HOUR))

    return [
        kwh("CHARGING").alias("total_energy_charged_kwh"),
        kwh("DISCHARGING").alias("total_energy_discharge_kwh"),
        hours("CHARGING").alias("charge_time_h"),
        hours("DISCHARGING").alias("discharge_time_h"),
        hours("IDLE").alias("idle_time_h"),
        F.try_divide(_state_sum("CHARGING", "power_sum"), _state_sum("CHARGING", "power_n")).alias("avg_charge_pow_w"),
        F.try_divide(_state_sum("DISCHARGING", "power_sum"), _state_sum("DISCHARGING", "power_n")).alias("avg_discharge_pow_w"),
    ]


def vehicle_energy(telemetry: DataFrame, hot: Sequence | None = None, **kw) -> DataFrame:
    """The first eight summary columns, one row per vehicle with samples."""
    return interval_sums(telemetry, hot=hot, **kw).groupBy("vehicle_id").agg(*energy_aggregates())


def latest_distance(distance: DataFrame) -> DataFrame:
    """Each vehicle's last distance row by (timestamp_ms, id), even when its
    distance is NULL. A partial max_by, so a busy vehicle costs one row per task."""
    last = F.max_by(F.struct("id", "timestamp_ms", "distance_km"), F.struct(*ORDER))
    return distance.groupBy("vehicle_id").agg(last.alias("_l")).select(
        "vehicle_id", "_l.id", "_l.timestamp_ms", "_l.distance_km"
    )


def energy_summary(telemetry: DataFrame, distance: DataFrame, hot: Sequence | None = None, **kw) -> DataFrame:
    """The per-vehicle energy summary with the latest distance and kWh per km.

    The efficiency divides all-history discharge by the latest 24-hour
    distance, as the operators' report always has; efficiency_same_window
    gives the same-window figure."""
    energy = vehicle_energy(telemetry, hot=hot, **kw)
    dist = latest_distance(distance).select("vehicle_id", "distance_km")
    out = energy.join(dist, "vehicle_id", "left")
    out = out.withColumn(
        "energy_effic_kwhpkm", ratio_or_inf(F.col("total_energy_discharge_kwh"), F.col("distance_km"))
    )
    return out.select(*SUMMARY_COLUMNS)


def daily_energy_by_vehicle(telemetry: DataFrame, hot: Sequence | None = None, **kw) -> DataFrame:
    """Energy and state hours per vehicle and UTC day; an interval counts on its closing sample's
    day."""
    sums = interval_sums(telemetry, {"day": utc_day("timestamp_ms")}, hot=hot, **kw)
    a = energy_aggregates()
    return sums.groupBy("vehicle_id", "day").agg(
        F.sum("samples").alias("samples"),
        a[0].alias("energy_charged_kwh"),
        a[1].alias("energy_discharged_kwh"),
        a[2], a[3], a[4],
    )


def hourly_fleet_energy(telemetry: DataFrame, hot: Sequence | None = None, **kw) -> DataFrame:
    """Fleet energy per UTC hour with distinct vehicles and samples; an interval counts in its
    closing hour."""
    sums = interval_sums(telemetry, {"hour": utc_hour("timestamp_ms")}, hot=hot, **kw)
    a = energy_aggregates()
    return sums.groupBy("hour").agg(
        F.countDistinct("vehicle_id").alias("vehicles"),
        F.sum("samples").alias("samples"),
        a[0].alias("charged_kwh"),
        a[1].alias("discharged_kwh"),
    )


def efficiency_same_window(telemetry: DataFrame, distance: DataFrame, window_ms: int = 86_400_000,
                           hot: Sequence | None = None, **kw) -> DataFrame:
    """Discharge energy closed in the 24 hours ending at each vehicle's latest
    distance reading, divided by that distance."""
    last = latest_distance(distance).select(
        "vehicle_id", F.col("timestamp_ms").alias("window_end_ms"), "distance_km"
    )
    iv = sample_intervals(telemetry, hot=hot, **kw).where(F.col("state") == "DISCHARGING")
    iv = iv.select("vehicle_id", "timestamp_ms", "kwh_term")
    # One row per vehicle and salt on the right: an equi-join that deals a busy vehicle's samples to many tasks.
    ends = last.select("vehicle_id", "window_end_ms", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = iv.withColumn("salt", F.pmod(F.xxhash64("timestamp_ms"), F.lit(SALTS)).cast("int"))
    inwin = salted.join(ends, ["vehicle_id", "salt"]).where(
        (F.col("timestamp_ms") > F.col("window_end_ms") - F.lit(window_ms))
        & (F.col("timestamp_ms") <= F.col("window_end_ms"))
    )
    kwh = inwin.groupBy("vehicle_id").agg((F.sum("kwh_term") / F.lit(KWH_DIVISOR)).alias("discharge_kwh_24h"))
    vehicles = telemetry.select("vehicle_id").distinct()
    out = last.join(vehicles, "vehicle_id", "left_semi").join(kwh, "vehicle_id", "left")
    out = out.withColumn("discharge_kwh_24h", F.coalesce("discharge_kwh_24h", F.lit(0.0)))
    return out.select(
        "vehicle_id", "window_end_ms", "distance_km", "discharge_kwh_24h",
        ratio_or_inf(F.col("discharge_kwh_24h"), F.col("distance_km")).alias("kwh_per_km"),
    )


def state_runs(telemetry: DataFrame, state: str, hot: Sequence | None = None, **kw) -> DataFrame:
    """Maximal runs of consecutive samples in one state (charging sessions,
    discharge trips), with the energy and time of the intervals they close."""
    # The samples in other states so far number the runs.
    iv = sample_intervals(telemetry, hot=hot, counts={"run": F.col("state") != state}, **kw)
    order = F.struct(*ORDER)
    return (
        iv.where(F.col("state") == state)
        .groupBy("vehicle_id", "run")
        .agg(
            F.min_by("id", order).alias("start_id"),
            F.min("timestamp_ms").alias("start_ms"),
            F.max("timestamp_ms").alias("end_ms"),
            F.count(F.lit(1)).alias("samples"),
            (F.sum("dt_ms").cast("double") / F.lit(float(MS_PER_HOUR))).alias("duration_h"),
            (F.sum("kwh_term") / F.lit(KWH_DIVISOR)).alias("energy_kwh"),
            F.min_by("soc", order).alias("soc_start"),
            F.max_by("soc", order).alias("soc_end"),
        )
        .drop("run")
    )


def idle_drain_by_day(telemetry: DataFrame, hot: Sequence | None = None, **kw) -> DataFrame:
    """Per vehicle and UTC day, state of charge lost over idle intervals
    (closed by an IDLE sample, both charges known): a parked pack that keeps
    draining points at self-discharge or a parasitic load. Drops and rises
    are summed apart; drain_pct_per_h is the drop per idle hour."""
    t = prepare_telemetry(telemetry)
    t = ordered_scan(t, "vehicle_id", ORDER, lags=("timestamp_ms", "soc"), hot=hot, **kw)
    idle = t.where((F.col("state") == "IDLE") & F.col("prev_timestamp_ms").isNotNull()
                   & F.col("soc").isNotNull() & F.col("prev_soc").isNotNull())
    d = F.col("prev_soc") - F.col("soc")
    g = idle.groupBy("vehicle_id", utc_day("timestamp_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("idle_intervals"),
        (F.sum(F.col("timestamp_ms") - F.col("prev_timestamp_ms")).cast("double") / F.lit(float(MS_PER_HOUR))).alias("idle_h"),
        F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0.0)).alias("soc_drop"),
        F.coalesce(F.sum(F.when(d < 0, -d)), F.lit(0.0)).alias("soc_rise"),
    )
    return g.withColumn("drain_pct_per_h", F.when(F.col("idle_h") > 0, F.col("soc_drop") / F.col("idle_h")))


def temperature_by_state(telemetry: DataFrame) -> DataFrame:
    """Per vehicle and charge state, how hot the pack runs: samples with a
    temperature, mean, population standard deviation, minimum and maximum.
    One partial aggregate; heat that only shows while charging points at
    the charger or the cooling during charge."""
    t = prepare_telemetry(telemetry).where(F.col("battery_temp").isNotNull())
    return t.groupBy("vehicle_id", "state").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("battery_temp").alias("mean_temp"),
        F.stddev_pop("battery_temp").alias("std_temp"),
        F.min("battery_temp").alias("min_temp"),
        F.max("battery_temp").alias("max_temp"),
    )


def state_transitions(telemetry: DataFrame, hot: Sequence | None = None, **kw) -> DataFrame:
    """Counts of consecutive-sample state changes per vehicle and (from, to) pair."""
    t = prepare_telemetry(telemetry)
    t = ordered_scan(t, "vehicle_id", ORDER, lags=("state",), hot=hot, **kw)
    return (
        t.where(F.col("prev_state").isNotNull() & (F.col("prev_state") != F.col("state")))
        .groupBy("vehicle_id", F.col("prev_state").alias("from_state"), F.col("state").alias("to_state"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def telemetry_gaps(telemetry: DataFrame, min_gap_ms: int = 600_000, hot: Sequence | None = None, **kw) -> DataFrame:
    """Consecutive samples of one vehicle more than ``min_gap_ms`` apart."""
    t = telemetry.select("vehicle_id", "id", "timestamp_ms")
    t = ordered_scan(t, "vehicle_id", ORDER, lags=("id", "timestamp_ms"), hot=hot, **kw)
    gap = F.col("timestamp_ms") - F.col("prev_timestamp_ms")
    return t.where(gap > F.lit(min_gap_ms)).select(
        "vehicle_id",
        F.col("prev_id").alias("from_id"),
        F.col("prev_timestamp_ms").alias("from_ms"),
        F.col("id").alias("to_id"),
        F.col("timestamp_ms").alias("to_ms"),
        gap.alias("gap_ms"),
    )


def latest_vehicle_status(telemetry: DataFrame) -> DataFrame:
    """Each vehicle's last sample by (timestamp_ms, id) with state and power."""
    t = clean_metrics(telemetry)
    metrics = ["soc", "soh", "battery_voltage", "current", "battery_temp", "charge_cycle"]
    last = F.max_by(F.struct("id", "timestamp_ms", *metrics), F.struct(*ORDER))
    out = t.groupBy("vehicle_id").agg(last.alias("_l")).select("vehicle_id", "_l.*")
    return out.withColumns(
        {"state": charge_state("current"), "power_w": power_w("battery_voltage", "current")}
    )


def vehicle_health_snapshot(telemetry: DataFrame) -> DataFrame:
    """Latest non-NULL state of health (with its time) and charge cycle per vehicle, by partial
    max_by."""
    t = clean_metrics(telemetry)
    order = F.struct(*ORDER)
    soh_last = F.max_by(F.struct("soh", "timestamp_ms"), F.when(F.col("soh").isNotNull(), order))
    cyc_last = F.max_by("charge_cycle", F.when(F.col("charge_cycle").isNotNull(), order))
    return t.groupBy("vehicle_id").agg(
        soh_last.alias("_s"),
        cyc_last.alias("latest_charge_cycle"),
        F.min("soh").alias("min_soh"),
        F.max("soh").alias("max_soh"),
    ).select(
        "vehicle_id",
        F.col("_s.soh").alias("latest_soh"),
        F.col("_s.timestamp_ms").alias("latest_soh_ms"),
        "latest_charge_cycle",
        "min_soh",
        "max_soh",
    )


def soh_trend(telemetry: DataFrame, span_start_day: float = 20485.0) -> DataFrame:
    """Least-squares slope of state of health per day, from partial sums."""
    t = clean_metrics(telemetry).where(F.col("soh").isNotNull())
    x = F.col("timestamp_ms") / F.lit(86_400_000.0)
    y = F.col("soh")
    g = t.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.covar_pop(x, y).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.min("timestamp_ms").alias("_t0"),
        F.max("timestamp_ms").alias("_t1"),
    )
    slope = F.when(F.col("_t0") != F.col("_t1"), F.try_divide(F.col("_cxy"), F.col("_vx")))
    g = g.withColumn("slope_per_day", slope)
    return g.select(
        "vehicle_id",
        "points",
        "slope_per_day",
        (F.col("_my") + F.col("slope_per_day") * (F.lit(span_start_day) - F.col("_mx"))).alias("soh_at_span_start"),
    )


def asof_distance(telemetry: DataFrame, distance: DataFrame, hot: Sequence | None = None, **kw) -> DataFrame:
    """Attaches to every sample the vehicle's latest distance row at or before it.

    Both tables are merged into one ordered stream per vehicle (distance rows
    sort before samples at the same instant) and the last distance row so far
    is carried forward with a running max, using the skew-safe ordered scan:
    no range join and no pairs."""
    s = telemetry.select(
        "vehicle_id", "timestamp_ms", F.lit(1).alias("_kind"), F.col("id").alias("_ord"), F.col("id"),
        F.lit(None).cast("struct<ts:bigint,id:bigint,km:double>").alias("_d"),
    )
    d = distance.select(
        "vehicle_id", "timestamp_ms", F.lit(0).alias("_kind"), F.col("id").alias("_ord"),
        F.lit(None).cast("bigint").alias("id"),
        F.struct(F.col("timestamp_ms").alias("ts"), F.col("id").alias("id"), F.col("distance_km").alias("km")).alias("_d"),
    )
    u = s.unionByName(d)
    u = ordered_scan(u, "vehicle_id", ("timestamp_ms", "_kind", "_ord"), maxes={"last_d": F.col("_d")}, hot=hot, **kw)
    return u.where(F.col("_kind") == 1).select(
        "id", "vehicle_id", "timestamp_ms",
        F.col("last_d.id").alias("distance_id"),
        F.col("last_d.ts").alias("distance_ms"),
        F.col("last_d.km").alias("distance_km"),
    )


def with_position(df: DataFrame, order_cols: Sequence, num_partitions: int | None = None,
                  name: str = "position") -> DataFrame:
    """Adds a 1-based global position in ``order_cols`` (a total order) without
    moving all rows into one task: rows are range-partitioned and sorted, each
    partition numbers its rows, and the per-partition counts (one row per
    partition) give each partition's offset."""
    from ampwise.plans.workspace import materialize

    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once: range bounds come from a sample that another run would draw anew.
    s = materialize(df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols))
    mid = F.monotonically_increasing_id()
    s = s.withColumn("_mid", mid).withColumns(
        {"_pid": F.shiftright(F.col("_mid"), 33), "_loc": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))}
    )
    offsets = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = offsets.withColumn(
        "_off", F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_off")
    out = s.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + F.col("_loc") + F.lit(1))
    return out.drop("_mid", "_pid", "_loc", "_off")


def top_rows(df: DataFrame, order_cols: Sequence, n: int, name: str = "position") -> DataFrame:
    """The first n rows in a total order, numbered; a distributed top-k."""
    top = df.orderBy(*order_cols).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)))


# Reference SQL (DuckDB dialect) over views named like the stored tables; the
# tests compare the DataFrame results with it.

INTERVALS_SQL = """
WITH t AS (
  SELECT id, vehicle_id, timestamp_ms, soc,
         CASE WHEN NOT isnan(battery_voltage) THEN battery_voltage END AS v,
         CASE WHEN NOT isnan("current") THEN "current" END AS c
  FROM telemetry),
s AS (
  SELECT *, CASE WHEN c < -0.5 THEN 'CHARGING' WHEN c > 0.5 THEN 'DISCHARGING' ELSE 'IDLE' END AS state,
         v * abs(c) AS p
  FROM t)
SELECT *, lag(timestamp_ms) OVER w AS pts, lag(p) OVER w AS pp,
       timestamp_ms - lag(timestamp_ms) OVER w AS d
FROM s WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp_ms, id)
"""

LATEST_DISTANCE_SQL = """
SELECT vehicle_id, id, timestamp_ms, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY timestamp_ms DESC, id DESC) AS rn
  FROM distance_travelled) WHERE rn = 1
"""

VEHICLE_ENERGY_SQL = f"""
WITH iv AS ({INTERVALS_SQL})
SELECT vehicle_id,
  CAST(coalesce(sum(CASE WHEN state = 'CHARGING' THEN coalesce((p + pp) * d, 0) END), 0) / 7200000000.0 AS DOUBLE) AS total_energy_charged_kwh,
  CAST(coalesce(sum(CASE WHEN state = 'DISCHARGING' THEN coalesce((p + pp) * d, 0) END), 0) / 7200000000.0 AS DOUBLE) AS total_energy_discharge_kwh,
  CAST(coalesce(sum(CASE WHEN state = 'CHARGING' THEN coalesce(d, 0) END), 0) AS DOUBLE) / 3600000.0 AS charge_time_h,
  CAST(coalesce(sum(CASE WHEN state = 'DISCHARGING' THEN coalesce(d, 0) END), 0) AS DOUBLE) / 3600000.0 AS discharge_time_h,
  CAST(coalesce(sum(CASE WHEN state = 'IDLE' THEN coalesce(d, 0) END), 0) AS DOUBLE) / 3600000.0 AS idle_time_h,
  avg(CASE WHEN state = 'CHARGING' THEN p END) AS avg_charge_pow_w,
  avg(CASE WHEN state = 'DISCHARGING' THEN p END) AS avg_discharge_pow_w
FROM iv GROUP BY vehicle_id
"""

ENERGY_SUMMARY_SQL = f"""
WITH e AS ({VEHICLE_ENERGY_SQL}), ld AS ({LATEST_DISTANCE_SQL})
SELECT e.*, ld.distance_km,
  CASE WHEN ld.distance_km IS NULL THEN NULL
       WHEN ld.distance_km = 0 THEN CASE WHEN e.total_energy_discharge_kwh > 0 THEN CAST('inf' AS DOUBLE) END
       ELSE e.total_energy_discharge_kwh / ld.distance_km END AS energy_effic_kwhpkm
FROM e LEFT JOIN ld USING (vehicle_id)
"""

INTERVAL_ENERGY_SQL = f"""
WITH iv AS ({INTERVALS_SQL})
SELECT id, vehicle_id, timestamp_ms, make_timestamp(timestamp_ms * 1000) AS "timestamp", state,
  p AS power_w, pts AS prev_ts_ms, pp AS prev_power_w, d / 1000.0 AS time_diff_s,
  (p + pp) / 2.0 AS avg_power_w, coalesce((p + pp) / 2.0 * (d / 1000.0) / 3600.0, 0.0) AS energy_wh
FROM iv
"""

DAILY_ENERGY_SQL = f"""
WITH iv AS ({INTERVALS_SQL})
SELECT vehicle_id, CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS day, count(*) AS samples,
  CAST(coalesce(sum(CASE WHEN state = 'CHARGING' THEN coalesce((p + pp) * d, 0) END), 0) / 7200000000.0 AS DOUBLE) AS energy_charged_kwh,
  CAST(coalesce(sum(CASE WHEN state = 'DISCHARGING' THEN coalesce((p + pp) * d, 0) END), 0) / 7200000000.0 AS DOUBLE) AS energy_discharged_kwh,
  CAST(coalesce(sum(CASE WHEN state = 'CHARGING' THEN coalesce(d, 0) END), 0) AS DOUBLE) / 3600000.0 AS charge_time_h,
  CAST(coalesce(sum(CASE WHEN state = 'DISCHARGING' THEN coalesce(d, 0) END), 0) AS DOUBLE) / 3600000.0 AS discharge_time_h,
  CAST(coalesce(sum(CASE WHEN state = 'IDLE' THEN coalesce(d, 0) END), 0) AS DOUBLE) / 3600000.0 AS idle_time_h
FROM iv GROUP BY ALL
"""

HOURLY_FLEET_ENERGY_SQL = f"""
WITH iv AS ({INTERVALS_SQL})
SELECT date_trunc('hour', make_timestamp(timestamp_ms * 1000)) AS hour,
  count(DISTINCT vehicle_id) AS vehicles, count(*) AS samples,
  CAST(coalesce(sum(CASE WHEN state = 'CHARGING' THEN coalesce((p + pp) * d, 0) END), 0) / 7200000000.0 AS DOUBLE) AS charged_kwh,
  CAST(coalesce(sum(CASE WHEN state = 'DISCHARGING' THEN coalesce((p + pp) * d, 0) END), 0) / 7200000000.0 AS DOUBLE) AS discharged_kwh
FROM iv GROUP BY ALL
"""

STATE_TRANSITIONS_SQL = f"""
WITH iv AS ({INTERVALS_SQL}),
pairs AS (SELECT vehicle_id, lag(state) OVER (PARTITION BY vehicle_id ORDER BY timestamp_ms, id) AS from_state,
                 state AS to_state FROM iv)
SELECT vehicle_id, from_state, to_state, count(*) AS transitions
FROM pairs WHERE from_state <> to_state GROUP BY ALL
"""

TELEMETRY_GAPS_SQL = """
WITH p AS (
  SELECT vehicle_id, lag(id) OVER w AS from_id, lag(timestamp_ms) OVER w AS from_ms, id AS to_id, timestamp_ms AS to_ms
  FROM telemetry WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp_ms, id))
SELECT vehicle_id, from_id, from_ms, to_id, to_ms, to_ms - from_ms AS gap_ms FROM p WHERE to_ms - from_ms > 600000
"""


def state_runs_sql(state: str) -> str:
    """Reference SQL of ``state_runs`` for one state (gaps and islands)."""
    return f"""
WITH iv AS ({INTERVALS_SQL}),
r AS (
  SELECT *, CASE WHEN NOT isnan(soc) THEN soc END AS soc_clean,
    sum(CASE WHEN state <> '{state}' THEN 1 ELSE 0 END) OVER (
      PARTITION BY vehicle_id ORDER BY timestamp_ms, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM iv)
SELECT vehicle_id,
  first(id ORDER BY timestamp_ms, id) AS start_id, min(timestamp_ms) AS start_ms, max(timestamp_ms) AS end_ms,
  count(*) AS samples,
  CAST(sum(coalesce(d, 0)) AS DOUBLE) / 3600000.0 AS duration_h,
  CAST(sum(coalesce((p + pp) * d, 0)) / 7200000000.0 AS DOUBLE) AS energy_kwh,
  first(soc_clean ORDER BY timestamp_ms, id) AS soc_start,
  last(soc_clean ORDER BY timestamp_ms, id) AS soc_end
FROM r WHERE state = '{state}' GROUP BY vehicle_id, run
"""


CHARGING_SESSIONS_SQL = state_runs_sql("CHARGING")
DISCHARGE_TRIPS_SQL = state_runs_sql("DISCHARGING")

ASOF_DISTANCE_SQL = """
WITH c AS (
  SELECT t.id, t.vehicle_id, t.timestamp_ms, d.id AS distance_id, d.timestamp_ms AS distance_ms, d.distance_km,
    row_number() OVER (PARTITION BY t.id ORDER BY d.timestamp_ms DESC NULLS LAST, d.id DESC NULLS LAST) AS rn
  FROM telemetry t LEFT JOIN distance_travelled d
    ON d.vehicle_id = t.vehicle_id AND d.timestamp_ms <= t.timestamp_ms)
SELECT id, vehicle_id, timestamp_ms, distance_id, distance_ms, distance_km FROM c WHERE rn = 1
"""

_CLEAN_TELEMETRY_SQL = """
SELECT id, timestamp_ms, vehicle_id,
  CASE WHEN NOT isnan(soc) THEN soc END AS soc,
  CASE WHEN NOT isnan(soh) THEN soh END AS soh,
  CASE WHEN NOT isnan(battery_voltage) THEN battery_voltage END AS battery_voltage,
  CASE WHEN NOT isnan("current") THEN "current" END AS "current",
  CASE WHEN NOT isnan(battery_temp) THEN battery_temp END AS battery_temp,
  CASE WHEN NOT isnan(charge_cycle) THEN charge_cycle END AS charge_cycle
FROM telemetry
"""

LATEST_VEHICLE_STATUS_SQL = f"""
WITH t AS ({_CLEAN_TELEMETRY_SQL}),
l AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY timestamp_ms DESC, id DESC) AS rn FROM t)
SELECT vehicle_id, id, timestamp_ms, soc, soh, battery_voltage, "current", battery_temp, charge_cycle,
  CASE WHEN "current" < -0.5 THEN 'CHARGING' WHEN "current" > 0.5 THEN 'DISCHARGING' ELSE 'IDLE' END AS state,
  battery_voltage * abs("current") AS power_w
FROM l WHERE rn = 1
"""

VEHICLE_HEALTH_SQL = f"""
WITH t AS ({_CLEAN_TELEMETRY_SQL})
SELECT vehicle_id,
  last(soh ORDER BY timestamp_ms, id) FILTER (WHERE soh IS NOT NULL) AS latest_soh,
  last(timestamp_ms ORDER BY timestamp_ms, id) FILTER (WHERE soh IS NOT NULL) AS latest_soh_ms,
  last(charge_cycle ORDER BY timestamp_ms, id) FILTER (WHERE charge_cycle IS NOT NULL) AS latest_charge_cycle,
  min(soh) AS min_soh, max(soh) AS max_soh
FROM t GROUP BY vehicle_id
"""

EFFICIENCY_SAME_WINDOW_SQL = f"""
WITH iv AS ({INTERVALS_SQL}), ld AS ({LATEST_DISTANCE_SQL}),
k AS (
  SELECT iv.vehicle_id, CAST(sum(coalesce((iv.p + iv.pp) * iv.d, 0)) / 7200000000.0 AS DOUBLE) AS kwh
  FROM iv JOIN ld ON iv.vehicle_id = ld.vehicle_id
  WHERE iv.state = 'DISCHARGING' AND iv.timestamp_ms > ld.timestamp_ms - 86400000 AND iv.timestamp_ms <= ld.timestamp_ms
  GROUP BY iv.vehicle_id)
SELECT ld.vehicle_id, ld.timestamp_ms AS window_end_ms, ld.distance_km, coalesce(k.kwh, 0.0) AS discharge_kwh_24h,
  CASE WHEN ld.distance_km IS NULL THEN NULL
       WHEN ld.distance_km = 0 THEN CASE WHEN coalesce(k.kwh, 0.0) > 0 THEN CAST('inf' AS DOUBLE) END
       ELSE coalesce(k.kwh, 0.0) / ld.distance_km END AS kwh_per_km
FROM ld LEFT JOIN k ON ld.vehicle_id = k.vehicle_id
WHERE ld.vehicle_id IN (SELECT vehicle_id FROM telemetry)
"""

IDLE_DRAIN_SQL = f"""
WITH iv AS ({INTERVALS_SQL}),
s AS (
  SELECT *, CASE WHEN NOT isnan(soc) THEN soc END AS soc_c FROM iv),
p AS (
  SELECT *, lag(soc_c) OVER (PARTITION BY vehicle_id ORDER BY timestamp_ms, id) AS prev_soc FROM s)
SELECT vehicle_id, CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS day, count(*) AS idle_intervals,
  CAST(sum(d) AS DOUBLE) / 3600000.0 AS idle_h,
  coalesce(sum(CASE WHEN prev_soc - soc_c > 0 THEN prev_soc - soc_c END), 0.0) AS soc_drop,
  coalesce(sum(CASE WHEN prev_soc - soc_c < 0 THEN soc_c - prev_soc END), 0.0) AS soc_rise,
  CASE WHEN sum(d) > 0 THEN coalesce(sum(CASE WHEN prev_soc - soc_c > 0 THEN prev_soc - soc_c END), 0.0)
       / (CAST(sum(d) AS DOUBLE) / 3600000.0) END AS drain_pct_per_h
FROM p WHERE state = 'IDLE' AND pts IS NOT NULL AND soc_c IS NOT NULL AND prev_soc IS NOT NULL
GROUP BY ALL
"""

TEMPERATURE_BY_STATE_SQL = f"""
WITH iv AS ({INTERVALS_SQL}),
t AS (SELECT vehicle_id, state, CASE WHEN NOT isnan(battery_temp) THEN battery_temp END AS temp
      FROM iv JOIN (SELECT id, battery_temp FROM telemetry) USING (id))
SELECT vehicle_id, state, count(*) AS samples, avg(temp) AS mean_temp, stddev_pop(temp) AS std_temp,
  min(temp) AS min_temp, max(temp) AS max_temp
FROM t WHERE temp IS NOT NULL GROUP BY ALL
"""
