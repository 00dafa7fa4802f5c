"""Summaries of vehicles' days that can be joined in time order.

Most figures about a vehicle depend on the order of its samples: an interval
closes with the next sample, and a silent temperature sensor counts as offline
from the tenth missing reading in a row on. A late sample changes what comes
after it. Yet nearly all of that lies within the sample's own UTC day, so
each vehicle and day has one summary made from its samples alone:

* its first and last sample, which close and open the intervals across midnight;
* energy, time and alerts within the day, by hour where needed;
* the missing readings at its start and end, which may belong to longer runs.

Two summaries of successive stretches of time join into the summary of both, so

* samples that follow the day's last one are summarised alone and joined to it;
* late samples only cause their own vehicle and day to be read again;
* what crosses midnight is added when the figures are read, from one row per
  vehicle and day.

The live views and the incremental batch summary share this.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ampwise.functions.columns import MS_PER_DAY, MS_PER_HOUR, interval_kwh, utc_day
from ampwise.operators import sequence
from ampwise.operators.alerts import OFFLINE_MIN_STREAK, SENSOR_OFFLINE, default_rules
from ampwise.operators.energy import ORDER, prepare_telemetry
from ampwise.operators.sequence import ordered_scan, resolve_hot

DAY = "event_date"
KEY = ["vehicle_id", DAY]
#: Additive sums: interval terms and times by state, power sums and counts for the averages.
SUMS = ["kwh_c", "kwh_d", "ms_c", "ms_d", "ms_i", "pw_c", "pn_c", "pw_d", "pn_d"]
STATES = ("CHARGING", "DISCHARGING", "IDLE")
HOUR_SUMS = ("samples", "charged", "discharged")
SUMMARY = ("vehicle_id string, event_date date, rows bigint, first struct<ts: bigint, id: bigint, power: double, state: string>, "
           "last struct<ts: bigint, id: bigint, power: double>, has_reading boolean, leading_silent bigint, trailing_silent bigint, "
           "offline bigint, kwh_c double, kwh_d double, ms_c bigint, ms_d bigint, ms_i bigint, pw_c double, pn_c bigint, pw_d double, "
           "pn_d bigint, alerts map<string, bigint>, hours map<int, struct<samples: bigint, charged: double, discharged: double>>, rebuilt bigint")
COLUMNS = ["rows", "first", "last", "has_reading", "leading_silent", "trailing_silent", "offline", *SUMS, "alerts", "hours"]


def scan_days(samples: DataFrame, busy: Sequence | None = None) -> DataFrame:
    """Samples with the number of their state, power, fired rules, the interval since the one before on
    the same day (``opens``: there is none), their order in the day (``seq``), and how many readings
    are missing since the day's last one; ``leading``: the day has had none.

    A day is sorted in one task, and nothing is carried from day to day; only ``busy`` vehicles,
    whose days are too large for that, take the scan that cuts them up. They are found if not given.
    Only the columns that summaries need are sorted."""
    t = prepare_telemetry(samples).where(F.col("vehicle_id").isNotNull())
    state = F.coalesce(*[F.when(F.col("state") == s, n) for n, s in enumerate(STATES)])
    t = t.select("vehicle_id", utc_day("timestamp_ms").alias(DAY), *ORDER, "power_w", state.alias("state"), F.col("battery_temp").isNotNull().alias("has_temp"),
                 *[F.coalesce(r.predicate, F.lit(False)).alias(r.name) for r in default_rules()])
    reading = F.col("has_temp")
    if busy is None:
        busy = resolve_hot(t, None, {})
    order = Window.partitionBy(*KEY).orderBy(*ORDER)
    found = t.where(~F.col("vehicle_id").isin(busy)) if busy else t
    found = found.withColumns({"prev_timestamp_ms": F.lag("timestamp_ms").over(order), "prev_power_w": F.lag("power_w").over(order),
                               "seq": F.row_number().over(order).cast("bigint")})
    found = found.withColumn("read", F.max(F.when(reading, F.col("seq"))).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    found = found.withColumn("leading", F.col("read").isNull())
    if busy:
        cut = ordered_scan(t.where(F.col("vehicle_id").isin(busy)), "vehicle_id", ORDER, lags=("timestamp_ms", "power_w"), seq="seq",
                           seq_of_last={"read": reading}, maxes={"read_ms": F.when(reading, F.col("timestamp_ms"))}, hot=busy)
        cut = cut.withColumn("leading", ~F.coalesce(utc_day("read_ms") == F.col(DAY), F.lit(False)))
        found = found.unionByName(cut.select(*found.columns))
    dt = F.when(utc_day("prev_timestamp_ms") == F.col(DAY), F.col("timestamp_ms") - F.col("prev_timestamp_ms"))
    return found.withColumns({"dt_ms": F.coalesce(dt, F.lit(0)), "opens": dt.isNull(), "kwh_term": interval_kwh("power_w", "prev_power_w", dt),
                              "streak": F.col("seq") - F.col("read")})


def _hour(ms: Column) -> Column:
    return F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("int")


def condense(scanned: DataFrame) -> DataFrame:
    """Scanned samples summed up by hour and state. The first sample of a day, and those that raise
    offline alerts or may, keep rows of their own: what comes after needs no other sample."""
    alone = F.col("opens") | F.col("leading") | (F.col("streak") >= OFFLINE_MIN_STREAK)
    # Numbers only: Spark sums these up by hash, while texts and structs would have all samples sorted again.
    return scanned.groupBy(*KEY, _hour(F.col("timestamp_ms")).alias("hour"), "state", F.when(alone, F.col("seq")).alias("place")).agg(
        F.count("*").alias("rows"), F.max("seq").alias("seq"), F.max("timestamp_ms").alias("ts"), F.max_by("id", "seq").alias("id"),
        F.max_by("power_w", "seq").alias("power"), F.max("read").alias("read"), F.max("streak").alias("streak"), F.max("leading").alias("leading"),
        F.sum("kwh_term").alias("kwh"), F.sum("dt_ms").alias("ms"), F.sum("power_w").alias("pw"), F.count("power_w").alias("pn"),
        *[F.count_if(r.name).alias(r.name) for r in default_rules()])


def _state_sum(state: str, column: str, kind: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("state") == STATES.index(state), F.col(column))), F.lit(0)).cast(kind)


def summarize(scanned: DataFrame) -> DataFrame:
    """One row for each vehicle and day of scanned samples."""
    return join_hours(condense(scanned))


def join_hours(condensed: DataFrame) -> DataFrame:
    """One row for each vehicle and day of condensed samples, by way of one for each hour."""
    sample, rules = ("ts", "id", "power"), [r.name for r in default_rules()]
    hours = condensed.groupBy(*KEY, "hour").agg(
        F.sum("rows").alias("rows"), *[F.min_by(c, "seq").alias(f"first_{c}") for c in (*sample, "state")],
        *[F.max_by(c, "seq").alias(f"last_{c}") for c in sample], F.max("seq").alias("seq"), F.max(F.when(~F.col("leading"), F.col("read"))).alias("read"),
        F.count_if("leading").alias("leading_silent"), F.count_if(~F.col("leading") & (F.col("streak") >= OFFLINE_MIN_STREAK)).alias("offline"),
        _state_sum("CHARGING", "kwh", "double").alias("kwh_c"), _state_sum("DISCHARGING", "kwh", "double").alias("kwh_d"),
        *[_state_sum(s, "ms", "bigint").alias(c) for c, s in (("ms_c", "CHARGING"), ("ms_d", "DISCHARGING"), ("ms_i", "IDLE"))],
        *[_state_sum(s, c, kind).alias(f"{c}_{s[0].lower()}") for s in ("CHARGING", "DISCHARGING") for c, kind in (("pw", "double"), ("pn", "bigint"))],
        *[F.sum(r).alias(r) for r in rules])
    ends = {end: [F.col(f"{end}_{c}").alias(c) for c in sample] for end in ("first", "last")}
    opened = F.element_at(F.array(*map(F.lit, STATES)), F.col("first_state") + 1).alias("state")
    hours = hours.withColumns({"first": F.struct(*ends["first"], opened), "last": F.struct(*ends["last"])})
    hour = F.struct("hour", F.struct(F.col("rows").alias("samples"), F.col("kwh_c").alias("charged"), F.col("kwh_d").alias("discharged")))
    days = hours.groupBy(*KEY).agg(
        F.min_by("first", "hour").alias("first"), F.max_by("last", "hour").alias("last"), F.max("seq").alias("seq"), F.max("read").alias("read"),
        *[F.sum(c).alias(c) for c in ("rows", "leading_silent", "offline", *SUMS, *rules)], F.map_from_entries(F.collect_list(hour)).alias("hours"))
    counts = F.create_map(*[x for r in rules for x in (F.lit(r), F.col(r))])
    return days.withColumns({"has_reading": F.col("read").isNotNull(), "trailing_silent": F.coalesce(F.col("seq") - F.col("read"), F.col("rows")),
                             "alerts": counts}).select(*KEY, *COLUMNS)


def _offline(carried: Column, silent: Column) -> Column:
    """How many of ``silent`` samples are offline after a run of ``carried`` silent ones."""
    def reached(n: Column) -> Column:
        return F.greatest(n - (OFFLINE_MIN_STREAK - 1), F.lit(0))
    return reached(carried + silent) - reached(carried)


def _across(after: Mapping[str, Column], last: Column) -> dict[str, Column]:
    """Sums and hours of a summary with the interval since ``last``, the sample before its first one."""
    first = after["first"]
    ms = F.coalesce(first["ts"] - last["ts"], F.lit(0))
    kwh = interval_kwh(first["power"], last["power"], ms)
    charged, discharged = (F.when(first["state"] == s, kwh).otherwise(0.0) for s in ("CHARGING", "DISCHARGING"))
    added = {"kwh_c": charged, "kwh_d": discharged}
    added |= {c: F.when(first["state"] == s, ms).otherwise(0) for c, s in (("ms_c", "CHARGING"), ("ms_d", "DISCHARGING"), ("ms_i", "IDLE"))}
    own = F.create_map(_hour(first["ts"]), F.struct(F.lit(0).cast("bigint").alias("samples"), charged.alias("charged"), discharged.alias("discharged")))
    return {c: after[c] + added.get(c, 0) for c in SUMS} | {"hours": _added(after["hours"], own)}


def _added(a: Column, b: Column) -> Column:
    def both(_, x: Column, y: Column) -> Column:
        return F.struct(*[(F.coalesce(x[c], F.lit(0)) + F.coalesce(y[c], F.lit(0))).alias(c) for c in HOUR_SUMS])
    return F.map_zip_with(a, b, both)


def _joined(a: Mapping[str, Column], b: Mapping[str, Column]) -> dict[str, Column]:
    """The summary of a stretch of time and the next one."""
    b = {**b, **_across(b, a["last"])}
    return {
        "rows": a["rows"] + b["rows"], "first": a["first"], "last": b["last"], "has_reading": a["has_reading"] | b["has_reading"],
        "leading_silent": F.when(a["has_reading"], a["leading_silent"]).otherwise(a["rows"] + b["leading_silent"]),
        "trailing_silent": F.when(b["has_reading"], b["trailing_silent"]).otherwise(a["trailing_silent"] + b["rows"]),
        "offline": a["offline"] + b["offline"] + F.when(a["has_reading"], _offline(a["trailing_silent"], b["leading_silent"])).otherwise(0),
        **{c: a[c] + b[c] for c in SUMS}, "hours": _added(a["hours"], b["hours"]),
        "alerts": F.map_zip_with(a["alerts"], b["alerts"], lambda _, x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0))),
    }


def advance(days: Callable[[list], DataFrame], stored: Callable[[list], DataFrame], new: DataFrame,
            version: int = 0) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """What new samples change: summaries, offline, and tables to unpersist after use.

    ``days(dates)`` gives the summaries held of some dates, and ``stored(dates)`` the
    samples already kept of them. The summaries take the place of those held; ``rebuilt``
    is the ``version`` that last read all of the day's samples. ``offline`` lists the samples that
    raise offline alerts or may, if days before end silently (``leading``); those listed for
    the day before it was rebuilt no longer count."""
    touched = new.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id", utc_day("timestamp_ms").alias(DAY)).agg(
        F.min("timestamp_ms").alias("ts"), F.min("id").alias("id"), F.count("*").alias("n")).persist()
    # One value for each day.
    dates = [r[0] for r in touched.select(DAY).distinct().collect()]
    held = touched.join(days(dates).select(*KEY, F.struct(*COLUMNS, "rebuilt").alias("held")), KEY, "left")
    # With a time equal to the last one's, a smaller id anywhere in the batch counts as late: at worst a day is read again in vain.
    late = (F.col("ts") < F.col("held.last.ts")) | ((F.col("ts") == F.col("held.last.ts")) & (F.col("id") < F.col("held.last.id")))
    held = held.withColumn("late", F.coalesce(late, F.lit(False)))
    rows = F.col("n") + F.when(F.col("late"), F.col("held.rows")).otherwise(0)
    held = held.select(*KEY, "late", rows.alias("n"), F.when(~F.col("late"), F.col("held")).alias("held")).persist()
    # One value for each day that late samples belong to, and the vehicles with a day too large for one task.
    late_days, busy = held.agg(F.collect_set(F.when(F.col("late"), F.col(DAY))),
                               F.collect_set(F.when(F.col("n") >= sequence.HOT_MIN_ROWS, F.col("vehicle_id")))).first()
    rows = new
    if late_days:
        old = stored(late_days).withColumn(DAY, utc_day("timestamp_ms"))
        rows = rows.unionByName(old.join(held.where("late").select(*KEY), KEY).select(*new.columns))
    condensed = condense(scan_days(rows, busy)).persist()

    made = join_hours(condensed).join(held.drop("n", "late"), KEY)
    before, after = ({c: F.col(f"held.{c}") for c in COLUMNS}, {c: F.col(c) for c in COLUMNS})
    both = _joined(before, after)
    follows = F.col("held").isNotNull()
    summaries = made.select(*KEY, *[F.when(follows, both[c]).otherwise(after[c]).alias(c) for c in COLUMNS],
                            F.when(follows, F.col("held.rebuilt")).otherwise(version).cast("bigint").alias("rebuilt"))

    silent = condensed.where(F.col("leading") | (F.col("streak") >= OFFLINE_MIN_STREAK)).select(
        *KEY, "id", F.col("ts").alias("timestamp_ms"), "seq", "streak", "leading")
    opening = silent.where("leading").groupBy(*KEY).agg(F.min("seq").alias("opening"))
    silent = silent.join(opening, KEY, "left").join(held.drop("n", "late"), KEY)
    run = F.when(~F.col("leading"), F.col("streak")).otherwise(F.col("seq") - F.col("opening") + 1 + F.coalesce("held.trailing_silent", F.lit(0)))
    offline = silent.select(*KEY, "id", "timestamp_ms", run.cast("bigint").alias("streak"),
                            (F.col("leading") & ~F.coalesce("held.has_reading", F.lit(False))).alias("leading"))
    return summaries, offline.where(F.col("leading") | (F.col("streak") >= OFFLINE_MIN_STREAK)), [touched, held, condensed]


# ---- figures across midnight ------------------------------------------------------

def whole_days(days: DataFrame) -> DataFrame:
    """``days`` with the intervals since the day before in their sums, and ``carried``: the
    silent samples that directly precede the day."""
    in_order = Window.partitionBy("vehicle_id").orderBy(DAY)
    before, upto = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(Window.unboundedPreceding, 0)
    d = days.withColumns({"last_before": F.lag("last").over(in_order), "rows_before": F.coalesce(F.sum("rows").over(before), F.lit(0)),
                          "read": F.when(F.col("has_reading"), F.sum("rows").over(upto) - F.col("trailing_silent"))})
    carried = F.col("rows_before") - F.coalesce(F.last("read", ignorenulls=True).over(before), F.lit(0))
    d = d.withColumn("carried", carried)
    return d.withColumns(_across({c: F.col(c) for c in COLUMNS}, F.col("last_before"))).drop("last_before", "rows_before", "read")


def vehicle_totals(days: DataFrame) -> DataFrame:
    """Energy sums for each vehicle."""
    return whole_days(days).groupBy("vehicle_id").agg(*[F.sum(c).alias(c) for c in SUMS])


def hourly_energy(days: DataFrame) -> DataFrame:
    """vehicle_id, hour, samples, charged and discharged (kWh before the final division)."""
    hours = whole_days(days).select("vehicle_id", DAY, F.explode("hours").alias("hour", "sums"))
    start = F.timestamp_millis(F.unix_date(DAY).cast("bigint") * MS_PER_DAY + F.col("hour") * MS_PER_HOUR)
    return hours.select("vehicle_id", start.alias("hour"), "sums.*")


def alert_counts(days: DataFrame) -> DataFrame:
    """Threshold and offline alerts for each type and vehicle that has some."""
    d = whole_days(days)
    offline = F.col("offline") + _offline(F.col("carried"), F.col("leading_silent"))
    every = F.map_concat("alerts", F.create_map(F.lit(SENSOR_OFFLINE), offline))
    counts = d.select("vehicle_id", F.explode(every).alias("alert_type", "n")).groupBy("alert_type", "vehicle_id").agg(F.sum("n").alias("alert_count"))
    return counts.where("alert_count > 0")


def offline_alerts(days: DataFrame, offline: DataFrame) -> DataFrame:
    """The alerts among ``offline`` samples, their runs continued from the days before."""
    run = F.col("streak") + F.when(F.col("leading"), F.col("carried")).otherwise(0)
    found = offline.join(whole_days(days).select(*KEY, "carried"), KEY).withColumn("streak", run)
    return found.where(F.col("streak") >= OFFLINE_MIN_STREAK).select(
        "id", "timestamp_ms", "vehicle_id", "streak", F.lit(SENSOR_OFFLINE).alias("alert_type"), F.lit("NA").alias("alert_value"))
