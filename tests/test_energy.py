import math

import pytest
from oracle import compare

from ampwise.operators import energy as en
from ampwise.sources.tables import read_telemetry, table_path
from helpers import by_key, distance_rows, telemetry_rows

# A small hand-worked fleet: irregular spacing, NULL voltage and current,
# a repeated sample, the +-0.5 A idle band and a single-sample vehicle.
SAMPLES = [
    dict(id=1, vehicle_id="A", t_s=0, battery_voltage=50.0, current=-10.0),
    dict(id=2, vehicle_id="A", t_s=1800, battery_voltage=50.0, current=-20.0),
    dict(id=3, vehicle_id="A", t_s=3600, battery_voltage=50.0, current=0.5),
    dict(id=4, vehicle_id="A", t_s=5400, battery_voltage=50.0, current=10.0),
    dict(id=5, vehicle_id="A", t_s=9000, battery_voltage=48.0, current=25.0),
    dict(id=6, vehicle_id="B", t_s=0, battery_voltage=50.0, current=10.0),
    dict(id=7, vehicle_id="B", t_s=3600, battery_voltage=None, current=10.0),
    dict(id=8, vehicle_id="B", t_s=7200, battery_voltage=50.0, current=10.0),
    dict(id=9, vehicle_id="B", t_s=10800, battery_voltage=50.0, current=None),
    dict(id=10, vehicle_id="C", t_s=0, battery_voltage=50.0, current=10.0),
    dict(id=11, vehicle_id="C", t_s=3600, battery_voltage=50.0, current=40.0),
    dict(id=12, vehicle_id="C", t_s=3600, battery_voltage=50.0, current=40.0),
    dict(id=13, vehicle_id="D", t_s=0, battery_voltage=50.0, current=-0.5),
]
DISTANCES = [
    dict(id=1, vehicle_id="A", t_s=9000, distance_km=20.0),
    dict(id=2, vehicle_id="A", t_s=3600, distance_km=35.0),
    dict(id=3, vehicle_id="B", t_s=3600, distance_km=12.0),
    dict(id=4, vehicle_id="B", t_s=9000, distance_km=None),
    dict(id=5, vehicle_id="C", t_s=9000, distance_km=0.0),
    dict(id=6, vehicle_id="Z", t_s=9000, distance_km=7.0),
]

EXPECTED = {
    "A": (0.375, 0.98125, 0.5, 1.5, 0.5, 750.0, 850.0, 20.0, 0.0490625),
    "B": (0.0, 0.0, 0.0, 2.0, 1.0, None, 500.0, None, None),
    "C": (0.0, 1.25, 0.0, 1.0, 0.0, None, 1500.0, 0.0, math.inf),
    "D": (0.0, 0.0, 0.0, 0.0, 0.0, None, None, None, None),
}


def _check_summary(df):
    got = by_key(df, "vehicle_id")
    assert set(got) == set(EXPECTED)
    for v, want in EXPECTED.items():
        row = [got[v][c] for c in en.SUMMARY_COLUMNS[1:]]
        for g, w in zip(row, want):
            assert (g is None and w is None) or g == pytest.approx(w), (v, row, want)


def test_energy_summary_hand_worked(spark):
    t, d = telemetry_rows(spark, SAMPLES), distance_rows(spark, DISTANCES)
    _check_summary(en.energy_summary(t, d, hot=[]))


def test_energy_summary_with_fine_buckets_for_busy_vehicle(spark):
    t, d = telemetry_rows(spark, SAMPLES), distance_rows(spark, DISTANCES)
    # Busy-vehicle path: A and C are cut into one-second buckets.
    _check_summary(en.energy_summary(t, d, hot=["A", "C"], hot_buckets=3))


def test_busy_vehicle_detection_is_bounded(spark):
    t = telemetry_rows(spark, SAMPLES)
    from ampwise.operators.sequence import heavy_keys

    assert heavy_keys(t, "vehicle_id", fraction=0.4, min_rows=1) == ["A"]
    assert heavy_keys(t, "vehicle_id", fraction=0.001, min_rows=1000) == []


def test_interval_energy_columns(spark):
    iv = en.interval_energy(telemetry_rows(spark, SAMPLES), hot=[])
    rows = by_key(iv, "id")
    assert rows[1]["prev_ts_ms"] is None and rows[1]["energy_wh"] == 0.0
    assert rows[2]["energy_wh"] == pytest.approx(375.0)
    assert rows[3]["state"] == "IDLE" and rows[3]["energy_wh"] == pytest.approx(256.25)
    assert rows[7]["power_w"] is None and rows[8]["prev_power_w"] is None
    assert rows[12]["time_diff_s"] == 0.0
    assert rows[13]["state"] == "IDLE"


def test_state_runs_add_up_to_summary(spark):
    t = telemetry_rows(spark, SAMPLES)
    trips = en.state_runs(t, "DISCHARGING", hot=[])
    total = {r["vehicle_id"]: r["e"] for r in trips.groupBy("vehicle_id").agg({"energy_kwh": "sum"})
             .withColumnRenamed("sum(energy_kwh)", "e").collect()}
    assert total["A"] == pytest.approx(0.98125)
    assert total["C"] == pytest.approx(1.25)
    a = [r for r in trips.collect() if r.vehicle_id == "A"]
    assert len(a) == 1 and a[0].start_id == 4 and a[0].samples == 2


def test_asof_distance_picks_latest_at_or_before(spark):
    t, d = telemetry_rows(spark, SAMPLES), distance_rows(spark, DISTANCES)
    rows = by_key(en.asof_distance(t, d, hot=[]), "id")
    assert rows[1]["distance_id"] is None
    assert rows[3]["distance_id"] == 2 and rows[3]["distance_km"] == 35.0
    assert rows[5]["distance_id"] == 1
    assert rows[9]["distance_id"] == 4 and rows[9]["distance_km"] is None


def test_with_position_is_a_global_order(spark):
    df = spark.range(0, 1000).selectExpr("id", "(id * 7919) % 1000 as k")
    out = en.with_position(df, ["k", "id"], num_partitions=7).collect()
    pos = sorted((r.position, r.k) for r in out)
    assert [p for p, _ in pos] == list(range(1, 1001))
    assert [k for _, k in pos] == sorted(k for _, k in pos)


@pytest.mark.parametrize("name,sql", [
    ("summary", en.ENERGY_SUMMARY_SQL),
    ("intervals", en.INTERVAL_ENERGY_SQL),
    ("latest", en.LATEST_DISTANCE_SQL),
])
def test_matches_reference_sql(spark, sf001, name, sql):
    from ampwise.sources.tables import read_distance, read_telemetry

    t = read_telemetry(spark, f"{sf001}/telemetry.parquet")
    d = read_distance(spark, f"{sf001}/distance_travelled.parquet")
    df = {"summary": lambda: en.energy_summary(t, d),
          "intervals": lambda: en.interval_energy(t),
          "latest": lambda: en.latest_distance(d)}[name]()
    assert compare(df, sql, sf001) == []


def test_busy_vehicle_with_one_repeated_timestamp_is_split(spark):
    """A parked vehicle repeating one stale snapshot: hundreds of rows share
    a timestamp, and range buckets still split them in (time, id) order."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from ampwise.operators.sequence import BUCKET, ordered_scan

    rows = [dict(id=i, vehicle_id="P", t_s=60 if 5 <= i < 600 else i, soc=float(i % 7)) for i in range(1, 700)]
    rows += [dict(id=1000 + i, vehicle_id="Q", t_s=30 * i, soc=1.0) for i in range(20)]
    t = telemetry_rows(spark, rows)
    got = ordered_scan(t, "vehicle_id", ("timestamp_ms", "id"), lags=("id",), seq="seq",
                       hot=["P"], hot_buckets=6, keep_bucket=True)
    same_ts = got.where((F.col("vehicle_id") == "P") & (F.col("timestamp_ms") == t.where("id = 5").first().timestamp_ms))
    assert same_ts.select(BUCKET).distinct().count() > 1
    w = Window.partitionBy("vehicle_id").orderBy("timestamp_ms", "id")
    want = t.select("id", F.lag("id").over(w).alias("prev_id"), F.row_number().over(w).alias("seq"))
    assert sorted(tuple(r) for r in got.select("id", "prev_id", "seq").collect()) == sorted(tuple(r) for r in want.collect())


def test_idle_drain_hand_worked(spark):
    # Parked from 0 s to 7200 s losing 2 points, one rise of 1 point, then a drive (not idle).
    rows = [dict(id=1, vehicle_id="V", t_s=0, soc=80.0, current=0.0),
            dict(id=2, vehicle_id="V", t_s=3600, soc=79.0, current=0.1),
            dict(id=3, vehicle_id="V", t_s=5400, soc=80.0, current=0.0),
            dict(id=4, vehicle_id="V", t_s=7200, soc=78.0, current=None),
            dict(id=5, vehicle_id="V", t_s=9000, soc=70.0, current=40.0),
            dict(id=6, vehicle_id="V", t_s=9600, soc=None, current=0.0)]
    (r,) = en.idle_drain_by_day(telemetry_rows(spark, rows), hot=[]).collect()
    assert (r.idle_intervals, r.idle_h, r.soc_drop, r.soc_rise) == (3, 2.0, 3.0, 1.0)
    assert r.drain_pct_per_h == pytest.approx(1.5)


@pytest.mark.parametrize("job", ["vehicle_energy", "daily_energy_by_vehicle", "hourly_fleet_energy"])
def test_energy_sums_scan_telemetry_once(spark, sf001, job):
    t = read_telemetry(spark, table_path(sf001, "telemetry"))
    plan = getattr(en, job)(t, hot=[])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_state_of_health_trend(spark):
    rows = [dict(id=i, vehicle_id="A", t_s=86_400 * i, soh=90.0 - i) for i in range(3)]
    rows += [dict(id=10, vehicle_id="A", t_s=0, soh=float("nan")), dict(id=11, vehicle_id="A", t_s=0, soh=None)]
    rows += [dict(id=20, vehicle_id="B", t_s=0, soh=80.0), dict(id=21, vehicle_id="B", t_s=0, soh=82.0), dict(id=30, vehicle_id="C", t_s=0)]
    got = {r.vehicle_id: r for r in en.soh_trend(telemetry_rows(spark, rows), span_start_day=19723.0 + 10).collect()}
    assert set(got) == {"A", "B"} and got["A"].points == 3
    assert math.isclose(got["A"].slope_per_day, -1.0) and math.isclose(got["A"].soh_at_span_start, 80.0)
    assert got["B"].points == 2 and got["B"].slope_per_day is None
