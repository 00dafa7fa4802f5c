"""Named jobs over a data folder holding the stored tables.

Every job takes the session and the folder that holds ``telemetry``,
``distance_travelled`` and ``responses`` (one Parquet dataset each), and
returns a DataFrame with the job's documented columns. Jobs that publish
(CSV reports, stored tables) write into a fresh folder under the session's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampwise import schemas
from ampwise.operators import alerts as al
from ampwise.operators import battery as bt
from ampwise.operators import daily_state as ds
from ampwise.operators import energy as en
from ampwise.operators import grid
from ampwise.operators.energy import top_rows, with_position
from ampwise.operators import ingest as ig
from ampwise.operators import models as md
from ampwise.operators import quality as qu
from ampwise.plans import renaming, reports, restatements, retention, stores
from ampwise.plans.workspace import materialize, run_folder
from ampwise.sources.sinks import write_csv_report
from ampwise.sources.store import Change, Store
from ampwise.sources.tables import read_distance, read_parquet, read_responses, read_telemetry, table_path, typed_telemetry


def _telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_telemetry(spark, table_path(data_dir, "telemetry"))


def _distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_distance(spark, table_path(data_dir, "distance_travelled"))


def _odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "odometer_readings"), schemas.ODOMETER)


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.alerts_log(_telemetry(spark, data_dir))


# ---- energy ---------------------------------------------------------------

def energy_summary_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-vehicle energy, state times, average power, latest distance and kWh/km,
    exported as a CSV report to ``out_dir``, replacing the one there; by default to a new folder."""
    out = out_dir or run_folder(spark, "energy_summary_report")
    return reports.publish_energy_summary(_telemetry(spark, data_dir), _distance(spark, data_dir), out)


def interval_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample: state, power, the previous sample's time and power, the interval it closes and
    that interval's trapezoid energy."""
    return en.interval_energy(_telemetry(spark, data_dir))


def latest_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's most recent 24-hour distance row, kept even when its distance is empty."""
    return en.latest_distance(_distance(spark, data_dir))


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten energy-summary rows in vehicle order, numbered, as shown to an operator after a
    run."""
    s = en.energy_summary(_telemetry(spark, data_dir), _distance(spark, data_dir))
    top = top_rows(s, ["vehicle_id"], 10)
    return top.select(F.col("position").cast("int").alias("position"), *en.SUMMARY_COLUMNS)


def daily_energy_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy charged and discharged and hours per state for every vehicle and UTC day."""
    return en.daily_energy_by_vehicle(_telemetry(spark, data_dir))


def hourly_fleet_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet energy charged and discharged per UTC hour, with active vehicles and samples (load
    curves)."""
    return en.hourly_fleet_energy(_telemetry(spark, data_dir))


def efficiency_same_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """kWh per km from the discharge energy inside the same 24 hours as each vehicle's latest
    distance."""
    return en.efficiency_same_window(_telemetry(spark, data_dir), _distance(spark, data_dir))


def charging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive charging samples per vehicle, with duration, energy and charge
    gained."""
    return en.state_runs(_telemetry(spark, data_dir), "CHARGING")


def discharge_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive discharging samples per vehicle, with duration, energy and charge
    used."""
    return en.state_runs(_telemetry(spark, data_dir), "DISCHARGING")


def idle_drain_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of charge lost while parked, per vehicle and UTC day, and the drain per idle hour."""
    return en.idle_drain_by_day(_telemetry(spark, data_dir))


def temperature_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery temperature per vehicle while charging, discharging and idle."""
    return en.temperature_by_state(_telemetry(spark, data_dir))


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each vehicle switches between charging, discharging and idle from one sample to the
    next."""
    return en.state_transitions(_telemetry(spark, data_dir))


def telemetry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of consecutive samples more than ten minutes apart: offline stretches the energy
    figures bridge."""
    return en.telemetry_gaps(_telemetry(spark, data_dir))


def latest_vehicle_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status board: each vehicle's newest sample with its state and power."""
    return en.latest_vehicle_status(_telemetry(spark, data_dir))


def vehicle_health_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known state of health and charge-cycle count per vehicle, with the range of health
    seen."""
    return en.vehicle_health_snapshot(_telemetry(spark, data_dir))


def soh_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of state of health per day for each vehicle, to spot fast-degrading
    packs."""
    return en.soh_trend(_telemetry(spark, data_dir))


def asof_distance_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample with the vehicle's latest distance reading taken at or before it."""
    return en.asof_distance(_telemetry(spark, data_dir), _distance(spark, data_dir))


def battery_capacity_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each battery's real capacity from the energy its charges took, to check its reported health."""
    return bt.capacity_estimate(_telemetry(spark, data_dir))


def charge_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet charging power by band of state of charge: where charging tapers, how large chargers must be."""
    return bt.charge_power_curve(_telemetry(spark, data_dir))


def soc_cycle_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deeply each battery is cycled, to judge wear beyond its charge-cycle counter."""
    return bt.cycle_depths(_telemetry(spark, data_dir))


def peak_charging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the most vehicles charging at once and the highest total charging power."""
    return bt.peak_charging_load(_telemetry(spark, data_dir))


def odometer_efficiency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per kilometre for each vehicle and UTC day, with distances from odometer readings."""
    return bt.odometer_efficiency(_telemetry(spark, data_dir), _odometer(spark, data_dir))


def remaining_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many kilometres each vehicle's present charge will last, by how far its charge took it so far."""
    return bt.remaining_range(_telemetry(spark, data_dir), _odometer(spark, data_dir))


def internal_resistance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each battery's internal resistance by month, to spot ageing that its reported health misses."""
    return bt.internal_resistance(_telemetry(spark, data_dir))


def telemetry_grid(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All vehicles' readings on one five-minute grid, short outages bridged, written as a table by
    date to ``out_dir``, by default a new folder."""
    store = Store(spark, (out_dir or run_folder(spark, "telemetry_grid")) + "/grid")
    rows = stores.with_event_date(grid.telemetry_grid(_telemetry(spark, data_dir)), "slot_ms")
    store.commit(Change(stores.ROWS, rows.hint("rebalance", stores.DATE), by=stores.DATE, replace=[None]))
    return store.read(stores.ROWS).drop(stores.DATE)


# ---- alerts ---------------------------------------------------------------

def anomaly_detection_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All alerts of a detection run, added to the alert store in ``out_dir``, exported there and
    summarised; by default in a new folder."""
    out = out_dir or run_folder(spark, "anomaly_detection_report")
    return reports.publish_alerts(_telemetry(spark, data_dir), out, store_path=f"{out}/alerts")


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four threshold rules over every stored sample: zero to three alerts per sample, no
    debounce."""
    return al.threshold_alerts(_telemetry(spark, data_dir))


def sensor_offline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per sample taken while the temperature sensor has been silent for ten samples or
    more."""
    return al.sensor_offline_alerts(_telemetry(spark, data_dir))


def alerts_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert counts per (type, vehicle), numbered in report order and written
    as a CSV folder in that order (part files follow the range partitions)."""
    s = al.alerts_summary(_alerts(spark, data_dir))
    ranked = materialize(with_position(s, ["alert_type", F.desc("alert_count"), "vehicle_id"]))
    write_csv_report(ranked.orderBy("position"), run_folder(spark, "alerts_summary") + "/alerts_summary")
    return ranked


def alerts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert count per type over the whole history, largest first, numbered."""
    s = al.alerts_by_type(_alerts(spark, data_dir))
    return with_position(s, [F.desc("alert_count"), "alert_type"]).select(
        "alert_type", "alert_count", F.col("position").cast("bigint").alias("position")
    )


def top_alert_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vehicles with the most alerts of any type, numbered."""
    s = al.alerts_by_vehicle(_alerts(spark, data_dir))
    return top_rows(s, [F.desc("alert_count"), "vehicle_id"], 10).select(
        "vehicle_id", "alert_count", F.col("position").cast("bigint").alias("position")
    )


def alerts_daily_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per UTC day and type with the number of vehicles affected, for trend dashboards."""
    return al.alerts_daily_by_type(_alerts(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive threshold alerts of one type on one vehicle merged into episodes."""
    return al.alert_episodes(_telemetry(spark, data_dir))


def sensor_offline_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each silent-sensor stretch long enough to raise offline alerts, with the alerts it raised."""
    return al.sensor_offline_episodes(_telemetry(spark, data_dir))


def alert_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time between alert episodes per vehicle and type, to tell chronic faults from one-off events."""
    return al.alert_recurrence(_telemetry(spark, data_dir))


def alert_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which alerts are new, still held or withdrawn since earlier runs; the new run then joins
    the alert store in ``out_dir``, which starts as a copy of the stored alerts. By default a new folder."""
    store = (out_dir or run_folder(spark, "alert_ledger")) + "/alerts"
    if stores.ROWS not in Store(spark, store):
        stores.init_alert_store(spark.read.parquet(table_path(data_dir, "alerts")), store)
    fresh = materialize(_alerts(spark, data_dir))
    found = materialize(al.compare_alerts(stores.read_alert_store(spark, store), fresh))
    stores.append_alerts(fresh, store)
    return found


def approx_heavy_alert_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles holding at least 1% of all alerts, with their counts and share."""
    return al.heavy_alert_vehicles(_alerts(spark, data_dir), share=0.01)


def fleet_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per UTC day for the fleet: active vehicles, samples, energy charged and discharged,
    alerts."""
    t = _telemetry(spark, data_dir)
    sums = en.interval_sums(t, {"day": en.utc_day("timestamp_ms")})
    a = en.energy_aggregates()
    daily = sums.groupBy("day").agg(
        F.countDistinct("vehicle_id").alias("vehicles"),
        F.sum("samples").alias("samples"),
        a[0].alias("charged_kwh"),
        a[1].alias("discharged_kwh"),
    )
    per_day_alerts = al.alerts_log(t).groupBy(en.utc_day("timestamp_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts")
    )
    return daily.join(per_day_alerts, "day", "left").withColumn("alerts", F.coalesce("alerts", F.lit(0)))


# ---- stored tables --------------------------------------------------------

def typed_telemetry_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned read analyses start from: NaN as NULL and a UTC timestamp beside the epoch
    milliseconds."""
    return typed_telemetry(_telemetry(spark, data_dir))


def latest_telemetry(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The last n stored rows by storage order (id), not by event time."""
    top = top_rows(_telemetry(spark, data_dir), [F.desc("id")], n)
    return top.select(F.col("position").cast("int").alias("position"), *schemas.TELEMETRY_COLUMNS)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of stored telemetry rows, distance rows and alerts, as each run reports them."""
    names = ["telemetry_rows", "distance_rows", "alert_rows"]
    frames = [_telemetry(spark, data_dir), _distance(spark, data_dir), _alerts(spark, data_dir)]
    # Each input contributes 1 to its own column; one global sum adds them up.
    parts = [
        df.select(*[F.lit(1 if n == name else 0).cast("bigint").alias(n) for n in names])
        for name, df in zip(names, frames)
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])


# ---- data quality and approximate views -------------------------------------

def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric: missing values, NaNs, range and values outside physical bounds."""
    return qu.data_quality_profile(_telemetry(spark, data_dir))


def distance_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: missing, zero, negative and implausibly large 24-hour distances."""
    return qu.distance_quality(_distance(spark, data_dir))


def repeated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: how many stored rows only repeat an earlier reading."""
    return qu.repeated_snapshots(_telemetry(spark, data_dir))


def dedup_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the cleaned table and returns it as stored."""
    out = run_folder(spark, "dedup_telemetry") + "/telemetry_dedup"
    qu.dedup_telemetry(_telemetry(spark, data_dir)).write.parquet(out)
    return read_telemetry(spark, out)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: rows stored more than an hour after their reading, and the longest delay."""
    return qu.late_arrival_report(_telemetry(spark, data_dir))


def approx_temp_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, approximate median, 95th and 99th percentile of battery temperature."""
    return qu.approx_temp_percentiles(_telemetry(spark, data_dir))


def approx_daily_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vehicles reporting each UTC day (HyperLogLog++)."""
    return qu.approx_daily_active_vehicles(_telemetry(spark, data_dir))


def approx_power_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fleet-wide power quantiles while charging, discharging and idle."""
    return qu.approx_power_quantiles_by_state(_telemetry(spark, data_dir))


def vehicle_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations whose history is split over several spellings."""
    return qu.vehicle_spellings(_telemetry(spark, data_dir), _distance(spark, data_dir))


def per_vehicle_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 100 reproducibly random samples from every vehicle, so busy vehicles do not dominate."""
    return qu.per_vehicle_sample(_telemetry(spark, data_dir))


# ---- landed API calls -----------------------------------------------------

def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_responses(spark, table_path(data_dir, "responses"))


def telemetry_ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CAN calls appended to a telemetry store; rejects set aside."""
    out = run_folder(spark, "telemetry_ingest_batch")
    return stores.ingest_batch(_responses(spark, data_dir), "telemetry", f"{out}/telemetry", f"{out}/rejects")


def distance_ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed distance calls appended to a distance store; failed calls set aside as rejects."""
    out = run_folder(spark, "distance_ingest_batch")
    return stores.ingest_batch(_responses(spark, data_dir), "distance", f"{out}/distance", f"{out}/rejects")


def response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failing call with its raw line, written to its own table."""
    out = run_folder(spark, "response_rejects") + "/rejects"
    ig.response_rejects(_responses(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def vehicle_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vehicle named by each successful roster call, in list order."""
    return ig.roster_entries(_responses(spark, data_dir)).drop("fetched_at_ms")


def telemetry_cycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per telemetry collection cycle: listed vehicles, successful and failed polls, failed
    vehicles."""
    return ig.telemetry_cycle_summary(_responses(spark, data_dir))


def distance_cycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distance collection cycle: listed vehicles, outcomes, failed vehicles and the 24-hour
    window."""
    return ig.distance_cycle_summary(_responses(spark, data_dir))


def cycle_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection cycle: how long its calls took and whether it overran its poll budget."""
    return ig.cycle_timing(_responses(spark, data_dir))


def roster_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed vehicle: how often the roster named it, double listings included, and when."""
    return ig.roster_membership(_responses(spark, data_dir))


def response_failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily API calls per endpoint by outcome class, from transport errors to successes."""
    return ig.response_failure_breakdown(_responses(spark, data_dir))


def landing_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch hour: how long landed lines took to arrive and how many came late."""
    return ig.landing_lag_report(_responses(spark, data_dir))


def can_metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: how often each metric was present in good CAN calls and how often event time
    fell back."""
    return ig.can_metric_coverage(_responses(spark, data_dir))


def stale_snapshot_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: share of good CAN polls that repeated the previous snapshot."""
    return ig.stale_snapshot_rate(_responses(spark, data_dir))


def vehicle_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive failed CAN polls per vehicle, and whether the run is still going."""
    return ig.vehicle_failure_streaks(_responses(spark, data_dir))


def telemetry_vs_landing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each good landed CAN reading checked against the telemetry store."""
    return ig.telemetry_vs_landing(_responses(spark, data_dir), _telemetry(spark, data_dir))


def vehicle_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which vehicles appear in telemetry, in distance rows and in landed calls."""
    return ig.vehicle_coverage(_telemetry(spark, data_dir), _distance(spark, data_dir), _responses(spark, data_dir))


def cell_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the cells of each pack drift apart, to find packs with a weak cell."""
    return ig.cell_imbalance(_responses(spark, data_dir))


def data_availability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours a day in which each vehicle's data was fresh, unchanged, failing or not asked for."""
    return ig.data_availability(_responses(spark, data_dir))


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field found in the API's responses with its types and when it was seen, to notice changes early."""
    return ig.payload_fields(_responses(spark, data_dir))


# ---- stores -----------------------------------------------------------------

INCREMENT_CUTOFF = "2026-02-20 00:00:00"
RETENTION_CUTOFF_MS = 1771113600000  # 2026-02-15 00:00 UTC
BACKFILL_FROM_MS = 1772150400000  # 2026-02-27 00:00 UTC
BACKFILL_TO_MS = 1772236800000  # 2026-02-28 00:00 UTC


def compact_telemetry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry rewritten into a table partitioned by UTC event date, each row once."""
    out = run_folder(spark, "compact_telemetry_dates") + "/telemetry"
    return stores.compact_by_date(_telemetry(spark, data_dir), out)


def telemetry_upsert_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings from landed CAN calls merged into a copy of the telemetry store by id."""
    path = run_folder(spark, "telemetry_upsert_from_landing") + "/telemetry"
    stores.init_store(_telemetry(spark, data_dir), path, "telemetry")
    incoming = ig.telemetry_from_responses(_responses(spark, data_dir))
    return stores.merge_by_key(path, incoming, "telemetry")


def distance_upsert_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance readings from landed calls merged into a copy of the distance store by id."""
    path = run_folder(spark, "distance_upsert_from_landing") + "/distance"
    stores.init_store(_distance(spark, data_dir), path, "distance")
    incoming = ig.distance_from_responses(_responses(spark, data_dir))
    return stores.merge_by_key(path, incoming, "distance")


def backfill_reingest_window(spark: SparkSession, data_dir: str,
                             from_ms: int = BACKFILL_FROM_MS, to_ms: int = BACKFILL_TO_MS) -> DataFrame:
    """Re-ingests one fetch window of landed CAN calls into a store built by the batch ingest."""
    out = run_folder(spark, "backfill_reingest_window")
    responses = _responses(spark, data_dir)
    stores.ingest_batch(responses, "telemetry", f"{out}/telemetry", f"{out}/rejects")
    return stores.backfill_window(responses, f"{out}/telemetry", from_ms, to_ms)


def incremental_energy_summary(spark: SparkSession, data_dir: str, cutoff: str = INCREMENT_CUTOFF) -> DataFrame:
    """Run one summarises rows stored before the cutoff and persists its state;
    run two folds in the rows stored since."""
    out = run_folder(spark, "incremental_energy_summary")
    t, d = _telemetry(spark, data_dir), _distance(spark, data_dir)
    cut = F.to_utc_timestamp(F.lit(cutoff), "UTC")
    before, since = F.col("created_at") < cut, F.col("created_at") >= cut
    # Run one: a date-partitioned store and a summary of each vehicle's days.
    base_store = stores.init_store(t.where(before), f"{out}/telemetry", "telemetry")
    stores.summarize_days(base_store).write.parquet(f"{out}/days")
    en.latest_distance(d.where(before)).write.parquet(f"{out}/latest_distance")
    # Run two: the summaries, the store for days with late rows, and the increment.
    days = spark.read.schema(ds.SUMMARY).parquet(f"{out}/days")
    store = Store(spark, f"{out}/telemetry").read(stores.ROWS)
    new_days = stores.fold_days(days, store, t.where(since))
    held = spark.read.parquet(f"{out}/latest_distance").withColumn("created_at", F.current_timestamp())
    dist = held.select(*schemas.DISTANCE_COLUMNS).unionByName(d.where(since))
    return stores.state_to_summary(ds.vehicle_totals(new_days), dist)


def rebuild_from_landing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuilds both stores from all landed calls in ``out_dir`` (by default a new folder), publishes
    the energy and alert reports from them, and returns each vehicle's energy figures and alert count."""
    out, responses = out_dir or run_folder(spark, "rebuild_from_landing"), _responses(spark, data_dir)
    telemetry = stores.ingest_batch(responses, "telemetry", f"{out}/telemetry", f"{out}/rejects")
    distance = stores.ingest_batch(responses, "distance", f"{out}/distance", f"{out}/rejects")
    stores.append_rejects(ig.response_rejects(responses.where(F.col("endpoint") == ig.ROSTER)), f"{out}/rejects")
    energy = reports.publish_energy_summary(telemetry, distance, out)
    alerts = al.alerts_by_vehicle(reports.publish_alerts(telemetry, out))
    return energy.join(alerts, "vehicle_id", "left").withColumn("alert_count", F.coalesce("alert_count", F.lit(0).cast("bigint")))


def telemetry_retention(spark: SparkSession, data_dir: str, cutoff_ms: int = RETENTION_CUTOFF_MS, out_dir: str | None = None) -> DataFrame:
    """Moves samples before the cutoff from the live store in ``out_dir``, which starts as a copy of
    telemetry, to an archive, and returns the hourly energy totals kept in their place."""
    path = (out_dir or run_folder(spark, "telemetry_retention")) + "/telemetry"
    if stores.ROWS not in Store(spark, path):
        stores.init_store(_telemetry(spark, data_dir), path, "telemetry")
    return retention.retire(spark, path, cutoff_ms)


def energy_restatements(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each vehicle's daily energy that the nightly runs published, added to the
    table in ``out_dir``, by default a new folder."""
    path = (out_dir or run_folder(spark, "energy_restatements")) + "/daily_energy"
    return restatements.publish(_telemetry(spark, data_dir), path)


def merge_vehicle_spellings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """New copies of the stored tables with each vehicle under one registration, in ``out_dir`` or a new
    folder, and how the energy figures of vehicles that had several spellings change."""
    return renaming.merge_spellings(spark, data_dir, out_dir or run_folder(spark, "merge_vehicle_spellings"))


# ---- learned views ----------------------------------------------------------

def usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles grouped into usage profiles by k-means over energy, state-time and alert figures."""
    return md.usage_clusters(_telemetry(spark, data_dir), _distance(spark, data_dir))


def soh_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear state-of-health trajectory per vehicle and when it is forecast to cross 80%."""
    return md.soh_forecast(_telemetry(spark, data_dir))


def temp_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples whose temperature departs from the vehicle's learned response to current."""
    return md.temp_anomalies(_telemetry(spark, data_dir))


def low_battery_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions, with the held-out area under the ROC curve on every row."""
    pred, auc = md.low_battery_forecast(_telemetry(spark, data_dir))
    return pred.withColumn("holdout_auc", F.lit(float(auc)))


# ---- reference SQL (DuckDB dialect) for the jobs composed here ------------------

REPORT_PREVIEW_SQL = f"""
WITH s AS ({en.ENERGY_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY vehicle_id) AS INTEGER) AS position, * FROM s ORDER BY vehicle_id LIMIT 10
"""

LATEST_TELEMETRY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS position, * FROM telemetry ORDER BY id DESC LIMIT 5
"""

ROW_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM telemetry) AS telemetry_rows,
  (SELECT count(*) FROM distance_travelled) AS distance_rows,
  (SELECT count(*) FROM ({al.ALERTS_LOG_SQL})) AS alert_rows
"""

FLEET_DAILY_ROLLUP_SQL = f"""
WITH iv AS ({en.INTERVALS_SQL}),
daily AS (
  SELECT CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS day, count(DISTINCT vehicle_id) AS vehicles,
    count(*) AS samples,
    CAST(coalesce(sum(CASE WHEN state = 'CHARGING' THEN coalesce((p + pp) * d, 0) END), 0) / 7200000000.0 AS DOUBLE) AS charged_kwh,
    CAST(coalesce(sum(CASE WHEN state = 'DISCHARGING' THEN coalesce((p + pp) * d, 0) END), 0) / 7200000000.0 AS DOUBLE) AS discharged_kwh
  FROM iv GROUP BY 1),
a AS (SELECT CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS day, count(*) AS alerts FROM ({al.ALERTS_LOG_SQL}) GROUP BY 1)
SELECT daily.*, coalesce(a.alerts, 0) AS alerts FROM daily LEFT JOIN a USING (day)
"""
