"""From landed fleet-API calls to typed telemetry and distance rows.

Each landed line is one API call. A call is validated in a fixed order
(transport error, HTTP error, unreadable body, reported failure, bad data,
missing keys); the first failing test names the reason. Good CAN calls are
flattened into one telemetry row, good distance calls into one distance
row; failures go to a rejects table with their raw line.

Everything here is a per-row projection, so the same functions serve the
batch jobs and the streaming queries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampwise import schemas
from ampwise.functions import payloads as pl
from ampwise.operators.sequence import ordered_scan, runs
from ampwise.sources.tables import distinct_calls

CAN = "can_latest"
DISTANCE = "distance"
ROSTER = "roster"
DISTANCE_KEYS = ["$.data.distance", "$.data.distancetravelled", "$.data.value"]

REJECT_COLUMNS = [
    "request_seq", "cycle_id", "collection", "endpoint", "vehicle_id",
    "fetched_at_ms", "http_status", "body", "error", "failure_reason",
]


def with_payload(calls: DataFrame) -> DataFrame:
    """Adds ``_v``, the parsed body."""
    pl.allow_duplicate_keys(calls.sparkSession)
    return calls.withColumn("_v", pl.parse_body("body"))


def _status_is_failure(v: Column) -> Column:
    return F.coalesce(pl.get(v, "$.status", "string") == F.lit("FAILURE"), F.lit(False))


def outcome_class(endpoint: Column | None = None) -> Column:
    """The first matching class of a call: transport, http_error, unreadable,
    reported_failure, bad_data (CAN calls only) or succeeded."""
    v = F.col("_v")
    endpoint = F.col("endpoint") if endpoint is None else endpoint
    data_bad = pl.is_present(v, "$.data") & ~pl.is_object(v, "$.data")
    return (
        F.when(F.col("error").isNotNull() | F.col("http_status").isNull(), F.lit("transport"))
        .when(F.col("http_status") >= 400, F.lit("http_error"))
        .when(~pl.is_object(v), F.lit("unreadable"))
        .when(_status_is_failure(v), F.lit("reported_failure"))
        .when((endpoint == F.lit(CAN)) & data_bad, F.lit("bad_data"))
        .otherwise(F.lit("succeeded"))
    )


def failure_reason() -> Column:
    """NULL for a good call, else the first failing test."""
    cls = outcome_class()
    ep = F.col("endpoint")
    return (
        F.when(cls != F.lit("succeeded"), cls)
        .when(ep.isin(CAN, DISTANCE) & F.col("vehicle_id").isNull(), F.lit("missing_vehicle"))
        .when((ep == F.lit(DISTANCE)) & F.col("end_time").isNull(), F.lit("missing_window"))
    )


def validate(calls: DataFrame) -> DataFrame:
    """Adds ``_v`` (parsed body) and ``failure_reason`` (NULL when the call is good)."""
    return with_payload(calls).withColumn("failure_reason", failure_reason())


def rejects(validated: DataFrame) -> DataFrame:
    """Failed calls with their raw line and the first failing test as the reason."""
    return validated.where(F.col("failure_reason").isNotNull()).select(*REJECT_COLUMNS)


def can_reading_columns(with_fallback_flag: bool = False) -> list[Column]:
    """The telemetry row of a good CAN call, from its parsed body."""
    v = F.col("_v")
    metrics = {m: pl.number(v, f"$.data.{m}.value") for m in schemas.METRICS}
    soc_ts = F.nullif(pl.get(v, "$.data.soc.timestamp", "bigint"), F.lit(0))
    volt_ts = F.nullif(pl.get(v, "$.data.battery_voltage.timestamp", "bigint"), F.lit(0))
    cols = [
        F.col("request_seq").alias("id"),
        F.coalesce(soc_ts, volt_ts, F.col("fetched_at_ms")).alias("timestamp_ms"),
        F.col("vehicle_id"),
        *[metrics[m].alias(m) for m in schemas.METRICS],
        F.current_timestamp().alias("created_at"),
    ]
    if with_fallback_flag:
        cols.append((soc_ts.isNull() & volt_ts.isNull()).alias("fallback_time"))
    return cols


def flatten_can(validated: DataFrame, with_fallback_flag: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    """Telemetry rows of the good CAN calls among validated calls."""
    good = validated.where((F.col("endpoint") == CAN) & F.col("failure_reason").isNull())
    return good.select(*can_reading_columns(with_fallback_flag), *extra)


def distance_reading_columns() -> list[Column]:
    """The distance row of a good distance call, from its parsed body."""
    return [
        F.col("request_seq").alias("id"),
        F.col("end_time").alias("timestamp_ms"),
        F.col("vehicle_id"),
        pl.first_present_number(F.col("_v"), DISTANCE_KEYS).alias("distance_km"),
        F.current_timestamp().alias("created_at"),
    ]


def flatten_distance(validated: DataFrame) -> DataFrame:
    """Distance rows of the good distance calls among validated calls."""
    good = validated.where((F.col("endpoint") == DISTANCE) & F.col("failure_reason").isNull())
    return good.select(*distance_reading_columns())


def telemetry_from_responses(responses: DataFrame) -> DataFrame:
    """Typed telemetry rows from landed calls: one per distinct good CAN call."""
    calls = distinct_calls(responses.where(F.col("endpoint") == CAN))
    return flatten_can(validate(calls))


def distance_from_responses(responses: DataFrame) -> DataFrame:
    """Typed distance rows from landed calls: one per distinct good distance call."""
    calls = distinct_calls(responses.where(F.col("endpoint") == DISTANCE))
    return flatten_distance(validate(calls))


def response_rejects(responses: DataFrame) -> DataFrame:
    """Every distinct landed call that fails validation, with its raw line and reason."""
    return rejects(validate(distinct_calls(responses)))


def cell_imbalance(responses: DataFrame) -> DataFrame:
    """Per vehicle, how far the cells of its pack drift apart, from good CAN calls that list
    at least two cell voltages; the last reading also names its weakest cell."""
    calls = validate(distinct_calls(responses.where(F.col("endpoint") == CAN)))
    items = pl.get(F.col("_v"), "$.data.cell_voltages.value", "array<variant>")
    r = flatten_can(calls.withColumn("items", items).where(F.size("items") > 1), extra=("items",))
    r = r.withColumn("cells", F.transform("items", lambda cell: pl.number(cell, "$")))
    r = r.where(F.size(F.array_compact("cells")) > 1)
    low = F.array_min("cells")
    r = r.withColumns({"spread": F.array_max("cells") - low, "weakest": F.array_position("cells", low)})
    last = F.max_by(F.struct("timestamp_ms", "spread", "weakest"), F.struct("timestamp_ms", "id"))
    g = r.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("readings"), last.alias("last"), F.max("spread").alias("max_spread_v"))
    return g.select("vehicle_id", "readings", F.col("last.timestamp_ms").alias("latest_ms"), F.col("last.spread").alias("latest_spread_v"),
                    F.col("last.weakest").alias("latest_weakest_cell"), "max_spread_v")


# ---- rosters and cycles ---------------------------------------------------

def roster_entries(responses: DataFrame) -> DataFrame:
    """One row per element of each good roster call's data list, in list order."""
    calls = with_payload(distinct_calls(responses.where(F.col("endpoint") == ROSTER)))
    good = calls.where(outcome_class() == F.lit("succeeded"))
    items = pl.get(F.col("_v"), "$.data", "array<variant>")
    exploded = good.select("request_seq", "cycle_id", "collection", "fetched_at_ms", F.posexplode(items).alias("_pos", "_item"))
    return exploded.select(
        "request_seq", "cycle_id", "collection", "fetched_at_ms",
        (F.col("_pos") + 1).cast("int").alias("position"),
        pl.get(F.col("_item"), "$.vehicleno", "string").alias("vehicle_id"),
    )


def _good_rosters(responses: DataFrame, collection: str) -> DataFrame:
    calls = with_payload(
        distinct_calls(responses.where((F.col("endpoint") == ROSTER) & (F.col("collection") == collection)))
    )
    good = calls.where(outcome_class() == F.lit("succeeded"))
    size = F.size(pl.get(F.col("_v"), "$.data", "array<variant>"))
    return good.groupBy("cycle_id").agg(
        F.sum(F.when(size >= 0, size).otherwise(0)).cast("bigint").alias("total_vehicles")
    )


def cycle_summary(responses: DataFrame, collection: str, endpoint: str) -> DataFrame:
    """Per cycle whose roster call succeeded: listed vehicles, successes,
    failures and the failed vehicles in call order."""
    rosters = _good_rosters(responses, collection)
    calls = validate(distinct_calls(
        responses.where((F.col("endpoint") == endpoint) & (F.col("collection") == collection))
    ))
    failed = F.col("failure_reason").isNotNull()
    aggs = [
        F.count_if(~failed).alias("success_count"),
        F.count_if(failed).alias("failed_count"),
        F.collect_list(F.when(failed, F.struct("request_seq", "vehicle_id"))).alias("_failed"),
    ]
    if endpoint == DISTANCE:
        aggs += [F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")]
    per_cycle = calls.groupBy("cycle_id").agg(*aggs)
    out = rosters.join(per_cycle, "cycle_id", "left")
    out = out.withColumns({
        "success_count": F.coalesce("success_count", F.lit(0)).cast("bigint"),
        "failed_count": F.coalesce("failed_count", F.lit(0)).cast("bigint"),
        "failed_vehicles": F.coalesce(
            F.transform(F.array_sort("_failed"), lambda x: x["vehicle_id"]),
            F.array().cast("array<string>"),
        ),
    })
    cols = ["cycle_id", "total_vehicles", "success_count", "failed_count", "failed_vehicles"]
    if endpoint == DISTANCE:
        cols += ["start_time", "end_time"]
    return out.select(*cols)


def telemetry_cycle_summary(responses: DataFrame) -> DataFrame:
    """Per telemetry cycle whose roster call succeeded: listed vehicles, poll outcomes, failed
    vehicles."""
    return cycle_summary(responses, "telemetry", CAN)


def distance_cycle_summary(responses: DataFrame) -> DataFrame:
    """Per distance cycle whose roster call succeeded: outcomes, failed vehicles and the request
    window."""
    return cycle_summary(responses, "distance", DISTANCE)


def cycle_timing(responses: DataFrame, telemetry_budget_s: float = 30.0, distance_budget_s: float = 300.0) -> DataFrame:
    """Per cycle: calls, first and last fetch time, duration and whether it overran the poll
    budget."""
    calls = distinct_calls(responses)
    g = calls.groupBy("cycle_id").agg(
        F.max("collection").alias("collection"),
        F.count(F.lit(1)).alias("calls"),
        F.min("fetched_at_ms").alias("first_ms"),
        F.max("fetched_at_ms").alias("last_ms"),
    )
    dur = (F.col("last_ms") - F.col("first_ms")) / F.lit(1000.0)
    budget = F.when(F.col("collection") == "telemetry", F.lit(telemetry_budget_s)).when(
        F.col("collection") == "distance", F.lit(distance_budget_s)
    )
    return g.withColumn("duration_s", dur).withColumn(
        "over_budget", F.coalesce(F.col("duration_s") > budget, F.lit(False))
    )


def roster_membership(responses: DataFrame) -> DataFrame:
    """Per listed vehicle: roster entries, cycles naming it, cycles naming it twice, first and last
    time. Counted per (vehicle, cycle) first, so no vehicle's entries meet in one task
    unaggregated."""
    e = roster_entries(responses)
    per_cycle = e.groupBy("vehicle_id", "cycle_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("fetched_at_ms").alias("f"), F.max("fetched_at_ms").alias("l")
    )
    return per_cycle.groupBy("vehicle_id").agg(
        F.sum("n").cast("bigint").alias("entries"),
        F.count(F.lit(1)).alias("cycles_listed"),
        F.count_if(F.col("n") > 1).alias("doubled_cycles"),
        F.min("f").alias("first_ms"),
        F.max("l").alias("last_ms"),
    )


# ---- call-level reports ---------------------------------------------------

def response_failure_breakdown(responses: DataFrame) -> DataFrame:
    """Daily call counts per endpoint in each outcome class (the first class a call matches)."""
    from ampwise.functions.columns import utc_day

    calls = with_payload(distinct_calls(responses)).withColumn("_cls", outcome_class())
    classes = ["transport", "http_error", "unreadable", "reported_failure", "bad_data", "succeeded"]
    g = calls.groupBy("endpoint", utc_day("fetched_at_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        *[F.count_if(F.col("_cls") == c).alias(c) for c in classes],
    )
    return g


def landing_lag_report(responses: DataFrame, late_after_s: float = 600.0) -> DataFrame:
    """Per fetch hour: lines, late lines and the largest and mean landing lag in seconds."""
    from ampwise.functions.columns import utc_hour

    calls = distinct_calls(responses)
    lag = (F.unix_micros("landed_at") - F.col("fetched_at_ms") * F.lit(1000)) / F.lit(1_000_000.0)
    calls = calls.withColumn("_lag", lag)
    return calls.groupBy(utc_hour("fetched_at_ms").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_lag") > late_after_s).alias("late_lines"),
        F.max("_lag").alias("max_lag_s"),
        F.avg("_lag").alias("avg_lag_s"),
    )


def can_readings(responses: DataFrame) -> DataFrame:
    """Telemetry rows with the call's fetch time and whether event time fell back to it."""
    calls = distinct_calls(responses.where(F.col("endpoint") == CAN))
    return flatten_can(validate(calls), with_fallback_flag=True, extra=["fetched_at_ms"])


def can_metric_coverage(responses: DataFrame) -> DataFrame:
    """Per vehicle: good CAN readings, how many carried each metric, and how many fell back to
    fetch time."""
    r = can_readings(responses)
    names = {"soc": "with_soc", "soh": "with_soh", "battery_voltage": "with_voltage",
             "current": "with_current", "battery_temp": "with_temp", "charge_cycle": "with_cycle"}
    return r.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("calls"),
        *[F.count(m).alias(n) for m, n in names.items()],
        F.count_if("fallback_time").alias("fallback_time"),
    )


def stale_snapshot_rate(responses: DataFrame, hot: Sequence | None = None, **kw) -> DataFrame:
    """Per vehicle: share of good CAN polls whose snapshot equals the previous poll's (NULL equal
    to NULL), using the skew-safe ordered scan in fetch order."""
    r = can_readings(responses).withColumn("snap", F.struct("timestamp_ms", *schemas.METRICS))
    r = r.select("vehicle_id", "fetched_at_ms", F.col("id").alias("request_seq"), "snap")
    r = ordered_scan(r, "vehicle_id", ("fetched_at_ms", "request_seq"), lags=("snap",), hot=hot, **kw)
    stale = F.col("prev_snap").isNotNull() & F.col("snap").eqNullSafe(F.col("prev_snap"))
    g = r.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("calls"), F.count_if(stale).alias("stale_calls"))
    return g.withColumn("stale_share", F.col("stale_calls") / F.col("calls"))


def vehicle_failure_streaks(responses: DataFrame, hot: Sequence | None = None, **kw) -> DataFrame:
    """Runs of consecutive failed CAN polls per vehicle in fetch order, and whether each run
    reaches the vehicle's last call. Runs come from running counts, then a partial aggregate per
    run."""
    calls = validate(distinct_calls(responses.where(F.col("endpoint") == CAN)))
    # Calls without a vehicle form a series too; joins need a key that is never NULL.
    key = F.coalesce(F.concat(F.lit("="), "vehicle_id"), F.lit(""))
    calls = calls.select(key.alias("series"), "request_seq", "fetched_at_ms", F.col("failure_reason").isNotNull().alias("failed"))
    order = ("fetched_at_ms", "request_seq")
    marked = runs(calls, "series", order, {"f": F.col("failed")}, hot=hot, **kw)
    last_call = calls.groupBy("series").agg(F.max(F.struct(*order)).alias("_last"))
    o = F.struct(*order)
    streaks = marked.where(F.col("f_run").isNotNull()).groupBy("series", "f_run").agg(
        F.min(o).alias("_first"), F.max(o).alias("_lastrun"), F.count(F.lit(1)).alias("calls")
    )
    out = streaks.join(last_call, "series", "left")
    return out.select(
        F.when(F.col("series") != "", F.expr("substring(series, 2)")).alias("vehicle_id"),
        F.col("_first.request_seq").alias("first_seq"),
        F.col("_first.fetched_at_ms").alias("first_ms"),
        F.col("_lastrun.request_seq").alias("last_seq"),
        F.col("_lastrun.fetched_at_ms").alias("last_ms"),
        "calls",
        (F.col("_lastrun") == F.col("_last")).alias("ongoing"),
    )


def data_availability(responses: DataFrame, max_gap_ms: int = 600_000, hot: Sequence | None = None, **kw) -> DataFrame:
    """Per vehicle and UTC day, the hours in which fresh data came in, nothing new came (``idle``),
    calls failed, or none was made for more than ``max_gap_ms``.

    Each CAN call closes the time since the vehicle's call before it. It brought nothing new if it
    has no metric, or repeats the last reading that had one."""
    from ampwise.functions.columns import MS_PER_HOUR, utc_day

    calls = distinct_calls(responses.where((F.col("endpoint") == CAN) & F.col("vehicle_id").isNotNull()))
    reading = F.struct(*can_reading_columns())
    calls = validate(calls).select("vehicle_id", "fetched_at_ms", "request_seq", F.when(F.col("failure_reason").isNull(), reading).alias("reading"))
    reading = F.struct(*[F.col(f"reading.{c}") for c in ("timestamp_ms", *schemas.METRICS)])
    # Only readings with a metric are compared and remembered.
    some = F.when(F.coalesce(*[F.col(f"reading.{m}") for m in schemas.METRICS]).isNotNull(), reading)
    calls = calls.select("vehicle_id", "fetched_at_ms", "request_seq", F.col("reading").isNull().alias("failed"), some.alias("snap"))
    order = ("fetched_at_ms", "request_seq")
    known = F.when(F.col("snap").isNotNull(), F.struct(*order, "snap"))
    calls = ordered_scan(calls, "vehicle_id", order, lags=("fetched_at_ms",), maxes_before={"known": known}, hot=hot, share_shuffle=True, **kw)
    ms = F.col("fetched_at_ms") - F.col("prev_fetched_at_ms")
    kind = (F.when(ms > max_gap_ms, F.lit("unpolled")).when(F.col("failed"), F.lit("failed"))
            .when(F.col("snap").isNull() | F.col("snap").eqNullSafe(F.col("known.snap")), F.lit("idle")).otherwise(F.lit("fresh")))
    calls = calls.select("vehicle_id", utc_day("fetched_at_ms").alias("day"), ms.alias("ms"), kind.alias("kind"))
    return calls.groupBy("vehicle_id", "day").agg(F.count(F.lit(1)).alias("calls"), *[
        (F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("ms"))), F.lit(0)) / F.lit(float(MS_PER_HOUR))).alias(f"{k}_h")
        for k in ("fresh", "idle", "failed", "unpolled")])


def payload_fields(responses: DataFrame) -> DataFrame:
    """Every field in the JSON objects that the API sent, by endpoint, path and type, with the number
    of calls that had it and when, to notice changes early.

    Bodies nest to any depth, so each is walked where it lies; every Arrow batch
    is counted up before anything is shuffled."""
    calls = distinct_calls(responses.where(F.col("body").isNotNull()).select("request_seq", "endpoint", "fetched_at_ms", "body"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for calls in batches:
            found: dict[tuple, list] = {}
            for endpoint, ms, body in zip(calls["endpoint"], calls["fetched_at_ms"].tolist(), calls["body"]):
                for field in pl.json_fields(body):
                    seen = found.setdefault((endpoint, *field), [0, ms, ms])
                    seen[:] = seen[0] + 1, min(seen[1], ms), max(seen[2], ms)
            yield pd.DataFrame([(*field, *seen) for field, seen in found.items()],
                               columns=["endpoint", "path", "json_type", "calls", "first_ms", "last_ms"])

    found = calls.select("endpoint", "fetched_at_ms", "body").mapInPandas(
        count, "endpoint string, path string, json_type string, calls bigint, first_ms bigint, last_ms bigint")
    return found.groupBy("endpoint", "path", "json_type").agg(
        F.sum("calls").alias("calls"), F.min("first_ms").alias("first_seen_ms"), F.max("last_ms").alias("last_seen_ms"))


def telemetry_vs_landing(responses: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Each good landed CAN reading with the number of stored telemetry rows of the same vehicle
    and time; the store side is counted per (vehicle, time) first, so the join stays one-to-one."""
    r = can_readings(responses).select(F.col("id").alias("request_seq"), "vehicle_id", "timestamp_ms")
    held = telemetry.groupBy("vehicle_id", "timestamp_ms").agg(F.count(F.lit(1)).alias("matching_rows"))
    out = r.join(held, ["vehicle_id", "timestamp_ms"], "left")
    out = out.withColumn("matching_rows", F.coalesce("matching_rows", F.lit(0)))
    return out.select("request_seq", "vehicle_id", "timestamp_ms", "matching_rows",
                      (F.col("matching_rows") > 0).alias("in_telemetry"))


def vehicle_coverage(telemetry: DataFrame, distance: DataFrame, responses: DataFrame) -> DataFrame:
    """Per vehicle: telemetry rows, distance rows and landed calls, and in which sources it
    appears; one union and one aggregate instead of outer joins."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    t = telemetry.select("vehicle_id", one.alias("t"), zero.alias("d"), zero.alias("c"))
    d = distance.select("vehicle_id", zero.alias("t"), one.alias("d"), zero.alias("c"))
    calls = distinct_calls(responses.where(F.col("endpoint").isin(CAN, DISTANCE) & F.col("vehicle_id").isNotNull()))
    c = calls.select("vehicle_id", zero.alias("t"), zero.alias("d"), one.alias("c"))
    g = t.unionByName(d).unionByName(c).groupBy("vehicle_id").agg(
        F.sum("t").alias("telemetry_rows"), F.sum("d").alias("distance_rows"), F.sum("c").alias("calls")
    )
    return g.withColumns({
        "in_telemetry": F.col("telemetry_rows") > 0,
        "in_distance": F.col("distance_rows") > 0,
        "in_responses": F.col("calls") > 0,
    })


# Reference SQL (DuckDB dialect) over views named like the stored tables; the
# tests compare the DataFrame results with it.

CYCLE_TIMING_SQL = """
WITH c AS (SELECT DISTINCT ON (request_seq) * FROM responses)
SELECT cycle_id, any_value(collection) AS collection, count(*) AS calls, min(fetched_at_ms) AS first_ms,
  max(fetched_at_ms) AS last_ms, (max(fetched_at_ms) - min(fetched_at_ms)) / 1000.0 AS duration_s,
  CASE any_value(collection) WHEN 'telemetry' THEN (max(fetched_at_ms) - min(fetched_at_ms)) / 1000.0 > 30
       WHEN 'distance' THEN (max(fetched_at_ms) - min(fetched_at_ms)) / 1000.0 > 300 ELSE false END AS over_budget
FROM c GROUP BY cycle_id
"""

LANDING_LAG_SQL = """
WITH c AS (SELECT DISTINCT ON (request_seq) * FROM responses),
l AS (SELECT fetched_at_ms, (epoch_us(landed_at) - fetched_at_ms * 1000) / 1000000.0 AS lag_s FROM c)
SELECT date_trunc('hour', make_timestamp(fetched_at_ms * 1000)) AS hour, count(*) AS lines,
  count(*) FILTER (WHERE lag_s > 600) AS late_lines, max(lag_s) AS max_lag_s, avg(lag_s) AS avg_lag_s
FROM l GROUP BY ALL
"""

VEHICLE_COVERAGE_SQL = """
WITH t AS (SELECT vehicle_id, count(*) AS telemetry_rows FROM telemetry GROUP BY ALL),
d AS (SELECT vehicle_id, count(*) AS distance_rows FROM distance_travelled GROUP BY ALL),
r AS (SELECT vehicle_id, count(DISTINCT request_seq) AS calls FROM responses
      WHERE endpoint IN ('can_latest', 'distance') AND vehicle_id IS NOT NULL GROUP BY ALL),
v AS (SELECT vehicle_id FROM t UNION SELECT vehicle_id FROM d UNION SELECT vehicle_id FROM r)
SELECT v.vehicle_id, coalesce(telemetry_rows, 0) AS telemetry_rows, coalesce(distance_rows, 0) AS distance_rows,
  coalesce(calls, 0) AS calls, coalesce(telemetry_rows, 0) > 0 AS in_telemetry,
  coalesce(distance_rows, 0) > 0 AS in_distance, coalesce(calls, 0) > 0 AS in_responses
FROM v LEFT JOIN t USING (vehicle_id) LEFT JOIN d USING (vehicle_id) LEFT JOIN r USING (vehicle_id)
"""
