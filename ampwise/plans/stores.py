"""Keeping the stored tables: batch ingest, compaction, keyed merges,
window backfills and the incremental energy summary.

Stores are tables partitioned by UTC event date that change in one step (see
``sources.store``): a merge that dies halfway leaves readers the old table, whole.
Appends are idempotent (rows whose key is already held are skipped), and merges
rewrite only the partitions they touch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ampwise import schemas
from ampwise.functions.columns import KWH_DIVISOR, MS_PER_HOUR, epoch_ms_to_timestamp, ratio_or_inf, utc_day
from ampwise.operators import energy as en
from ampwise.operators import ingest as ig
from ampwise.operators import daily_state as ds
from ampwise.plans.workspace import materialize
from ampwise.sources.sinks import keyed_merge
from ampwise.sources.store import Change, Store
from ampwise.sources.tables import distinct_calls

DATE = "event_date"
#: The one table of a store.
ROWS = "rows"


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None if there is no such folder; other errors are passed on."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place):
        return None
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)


def with_event_date(df: DataFrame, ts: str = "timestamp_ms") -> DataFrame:
    return df.withColumn(DATE, utc_day(ts))


def store_schema(kind: str):
    """Schema of a stored table of one kind, with its event_date partition column."""
    base = schemas.TELEMETRY if kind == "telemetry" else schemas.DISTANCE
    return T.StructType([*base.fields, T.StructField(DATE, T.DateType())])


def read_store(spark: SparkSession, path: str, kind: str) -> DataFrame:
    cols = schemas.TELEMETRY_COLUMNS if kind == "telemetry" else schemas.DISTANCE_COLUMNS
    return Store(spark, path).read(ROWS, schema=store_schema(kind)).select(*cols)


def replace_dates(store: Store, content: DataFrame, dates: DataFrame) -> None:
    """Makes ``content`` all that the store holds of the ``dates`` (one column, a value for each day)."""
    # Brought together by day, rows fill few files, and no task sorts more than it is dealt.
    store.commit(Change(ROWS, content.hint("rebalance", DATE), by=DATE, replace=[r[0] for r in dates.distinct().collect()]))


def append_rejects(bad: DataFrame, path: str) -> None:
    """Adds failed calls to the rejects table at ``path``, each call once."""
    store = Store(bad.sparkSession, path)
    if ROWS in store:
        bad = bad.join(store.read(ROWS).select("request_seq"), "request_seq", "left_anti").select(*bad.columns)
    store.commit(Change(ROWS, bad))


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return Store(spark, path).read(ROWS)


def ingest_batch(responses: DataFrame, kind: str, store_path: str, rejects_path: str) -> DataFrame:
    """Appends the good calls of one kind ('telemetry' or 'distance') to the
    store and the failed ones to the rejects table. Calls already stored
    (by id = request_seq) are skipped, so a rerun over the same landed lines
    adds nothing. Returns the store.

    Bodies are parsed once: each call becomes either its flattened row or
    its reject row (raw body kept only there), and that compact projection
    is persisted for the two writes, so no body is parsed twice."""
    spark = responses.sparkSession
    endpoint = ig.CAN if kind == "telemetry" else ig.DISTANCE
    calls = ig.validate(distinct_calls(responses.where(F.col("endpoint") == endpoint)))
    ok = F.col("failure_reason").isNull()
    row = ig.can_reading_columns() if kind == "telemetry" else ig.distance_reading_columns()
    compact = calls.select(
        F.when(ok, F.struct(*row)).alias("_good"),
        F.when(~ok, F.struct(*ig.REJECT_COLUMNS)).alias("_bad"),
    ).persist()
    try:
        good = compact.where(F.col("_good").isNotNull()).select("_good.*")
        bad = compact.where(F.col("_bad").isNotNull()).select("_bad.*")
        store = Store(spark, store_path)
        if ROWS in store:
            good = good.join(store.read(ROWS).select("id"), "id", "left_anti").select(*good.columns)
        store.commit(Change(ROWS, with_event_date(good), by=DATE))
        append_rejects(bad, rejects_path)
    finally:
        compact.unpersist()
    return read_store(spark, store_path, kind)


def init_store(df: DataFrame, path: str, kind: str) -> DataFrame:
    """Creates a date-partitioned store from a table, balanced across files:
    rows are range-partitioned by (date, vehicle, time) so that a busy day or
    vehicle is spread over many files, each sorted for pruning."""
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = Store(spark, path)
    if ROWS in store:
        raise ValueError(f"{path} holds a table already")
    out = with_event_date(df).repartitionByRange(n, DATE, "vehicle_id", "timestamp_ms", "id")
    store.commit(Change(ROWS, out.sortWithinPartitions(DATE, "vehicle_id", "timestamp_ms", "id"), by=DATE))
    return read_store(spark, path, kind)


def compact_by_date(telemetry: DataFrame, path: str) -> DataFrame:
    """Rewrites telemetry into a table partitioned by UTC event date, each row once."""
    init_store(telemetry, path, "telemetry")
    return Store(telemetry.sparkSession, path).read(ROWS)


def merge_by_key(store_path: str, incoming: DataFrame, kind: str, keys: Sequence[str] = ("id",),
                 keep_from_existing: Sequence[str] = ("created_at",)) -> DataFrame:
    """Upserts ``incoming`` into the store in place: a new key is inserted, a
    held key is replaced (keeping its held created_at). Only partitions that
    receive a row or lose a replaced one are rewritten. Running the same
    merge again changes nothing."""
    spark = incoming.sparkSession
    store = Store(spark, store_path)
    # Written once: both the dates it touches and their new content are made from it.
    incoming = materialize(with_event_date(incoming))
    merged, touched = keyed_merge(store.read(ROWS), incoming, list(keys), DATE, keep_from_existing)
    replace_dates(store, merged, touched)
    return read_store(spark, store_path, kind)


def backfill_window(responses: DataFrame, store_path: str, from_ms: int, to_ms: int) -> DataFrame:
    """Re-ingests the CAN calls fetched in [from_ms, to_ms) and replaces
    exactly the store rows whose id is one of those calls. Rows outside the
    window, and their created_at, stay as they are."""
    spark = responses.sparkSession
    window = responses.where(
        (F.col("endpoint") == ig.CAN) & (F.col("fetched_at_ms") >= from_ms) & (F.col("fetched_at_ms") < to_ms)
    )
    calls = ig.validate(distinct_calls(window))
    fresh = with_event_date(ig.flatten_can(calls))
    store = Store(spark, store_path)
    existing = store.read(ROWS)
    window_ids = calls.select(F.col("request_seq").alias("id"))
    touched = (
        fresh.select(DATE)
        .union(existing.join(window_ids, "id", "left_semi").select(DATE))
        .distinct()
    )
    stay = existing.join(touched, DATE, "left_semi").join(window_ids, "id", "left_anti")
    content = stay.unionByName(fresh.select(*existing.columns))
    replace_dates(store, content, touched)
    return read_store(spark, store_path, "telemetry")


# ---- incremental energy summary ------------------------------------------

def summarize_days(telemetry: DataFrame) -> DataFrame:
    """Run one: a summary of each vehicle's days (see ``operators.daily_state``)."""
    return ds.summarize(ds.scan_days(telemetry.select(*schemas.TELEMETRY_COLUMNS))).withColumn("rebuilt", F.lit(0).cast("bigint"))


def fold_days(days: DataFrame, store: DataFrame, increment: DataFrame) -> DataFrame:
    """Run two: the summaries updated with newly stored rows. Only days to which a vehicle's
    rows came late are read again from ``store``, which carries the event_date column."""
    new = increment.select(*schemas.TELEMETRY_COLUMNS)

    def stored(dates: list) -> DataFrame:
        return store.where(F.col(DATE).isin(dates)).select(*schemas.TELEMETRY_COLUMNS)

    fresh, _, cached = ds.advance(lambda dates: days.where(F.col(DATE).isin(dates)), stored, new)
    # The result outlives what it was made from.
    fresh = materialize(fresh)
    for df in cached:
        df.unpersist()
    return days.join(fresh, ds.KEY, "left_anti").select(*fresh.columns).unionByName(fresh)


def state_to_summary(state: DataFrame, distance: DataFrame) -> DataFrame:
    hours = F.lit(float(MS_PER_HOUR))
    e = state.select(
        "vehicle_id",
        (F.col("kwh_c") / F.lit(KWH_DIVISOR)).alias("total_energy_charged_kwh"),
        (F.col("kwh_d") / F.lit(KWH_DIVISOR)).alias("total_energy_discharge_kwh"),
        (F.col("ms_c").cast("double") / hours).alias("charge_time_h"),
        (F.col("ms_d").cast("double") / hours).alias("discharge_time_h"),
        (F.col("ms_i").cast("double") / hours).alias("idle_time_h"),
        F.try_divide(F.col("pw_c"), F.col("pn_c")).alias("avg_charge_pow_w"),
        F.try_divide(F.col("pw_d"), F.col("pn_d")).alias("avg_discharge_pow_w"),
    )
    dist = en.latest_distance(distance).select("vehicle_id", "distance_km")
    out = e.join(dist, "vehicle_id", "left").withColumn(
        "energy_effic_kwhpkm", ratio_or_inf(F.col("total_energy_discharge_kwh"), F.col("distance_km"))
    )
    return out.select(*en.SUMMARY_COLUMNS)


# ---- alert store ------------------------------------------------------------

ALERT_KEY = ["id", "alert_type"]


def _alert_store_schema():
    return T.StructType([*schemas.ALERTS.fields, T.StructField("created_at", T.TimestampType()), T.StructField(DATE, T.DateType())])


def append_alerts(alerts: DataFrame, store_path: str) -> None:
    """Adds a run's alerts to the alert store with the time of storage."""
    _add_alerts(with_event_date(alerts).withColumn("created_at", F.current_timestamp()), store_path)


def init_alert_store(alerts: DataFrame, store_path: str) -> None:
    """Starts an alert store with the alerts that earlier runs left, as they were stored."""
    _add_alerts(with_event_date(alerts.withColumn("timestamp", epoch_ms_to_timestamp("timestamp_ms"))), store_path)


def _add_alerts(alerts: DataFrame, store_path: str) -> None:
    rows = alerts.select(*_alert_store_schema().fieldNames())
    Store(alerts.sparkSession, store_path).commit(Change(ROWS, rows, by=DATE))


def read_alert_store(spark: SparkSession, store_path: str) -> DataFrame:
    return Store(spark, store_path).read(ROWS, schema=_alert_store_schema())


def _fingerprints(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    h = F.xxhash64(*cols).cast("decimal(38,0)")
    return df.groupBy(DATE).agg(F.count(F.lit(1)).alias("_n"), F.sum(h).alias("_h"))


def replace_alerts(store_path: str, fresh_alerts: DataFrame) -> DataFrame:
    """Makes the stored alert table hold exactly one row per (id, alert_type)
    of the fresh run, in place: held copies collapse, changed values are
    updated, alerts the fresh run no longer raises are removed, and an alert
    keeps the time it was first stored. Only dates
    whose content differs (by row count and an order-free hash of the rows)
    are rewritten, so repeating the merge rewrites nothing."""
    spark = fresh_alerts.sparkSession
    cols = list(schemas.ALERTS.fieldNames())
    fresh = with_event_date(fresh_alerts.dropDuplicates(ALERT_KEY).select(*cols))
    store = Store(spark, store_path)
    held = store.read(ROWS, schema=_alert_store_schema())
    old_fp = _fingerprints(held, cols).select(DATE, F.col("_n").alias("_on"), F.col("_h").alias("_oh"))
    new_fp = _fingerprints(fresh, cols)
    changed = old_fp.join(new_fp, DATE, "full").where(
        ~(F.col("_on").eqNullSafe(F.col("_n")) & F.col("_oh").eqNullSafe(F.col("_h")))
    ).select(DATE)
    since = held.groupBy(*ALERT_KEY).agg(F.min("created_at").alias("created_at"))
    content = fresh.join(changed, DATE, "left_semi").join(since, ALERT_KEY, "left")
    replace_dates(store, content.withColumn("created_at", F.coalesce("created_at", F.current_timestamp())), changed)
    return read_alert_store(spark, store_path).select(*cols)
