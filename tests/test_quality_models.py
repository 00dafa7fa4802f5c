"""Sampling, approximate views and learned views against brute force,
exact recomputation or held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ampwise.operators import models as md
from ampwise.operators import quality as qu
from ampwise.sources.tables import read_telemetry
from helpers import telemetry_rows


def test_per_vehicle_sample_is_the_k_smallest_keys(spark):
    sizes = {"one": 1, "few": 40, "many": 700, "busy": 3000}
    rows, n = [], 0
    for v, size in sizes.items():
        for i in range(size):
            n += 1
            rows.append(dict(id=n, vehicle_id=v, t_s=i))
    t = telemetry_rows(spark, rows)
    got = qu.per_vehicle_sample(t, k=100, seed=3)
    u = F.pmod(F.xxhash64(F.col("id"), F.lit(3)), F.lit(2 ** 53))
    brute = t.withColumn("_r", F.row_number().over(Window.partitionBy("vehicle_id").orderBy(u, "id"))).where("_r <= 100")
    assert sorted(r.id for r in got.collect()) == sorted(r.id for r in brute.collect())
    counts = {r.vehicle_id: r["count"] for r in got.groupBy("vehicle_id").count().collect()}
    assert counts == {"one": 1, "few": 40, "many": 100, "busy": 100}


def test_approx_percentiles_within_rank_error(spark):
    rng = np.random.default_rng(1)
    temps = rng.normal(30, 5, 2000)
    t = telemetry_rows(spark, [dict(id=i, vehicle_id="V", t_s=i, battery_temp=float(x)) for i, x in enumerate(temps)]
                       + [dict(id=5000, vehicle_id="V", t_s=9999, battery_temp=float("nan"))])
    r = qu.approx_temp_percentiles(t).first()
    assert r.readings == 2000
    for q, got in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
        rank = (temps <= got).mean()
        assert abs(rank - q) <= 0.002, (q, rank)


def test_soh_forecast_matches_least_squares(spark):
    days = np.arange(0, 200, 5, dtype=float)
    soh = 100 - 0.05 * days + np.sin(days) * 0.1
    rows = [dict(id=i + 1, vehicle_id="V", t_s=int(d * 86400), soh=float(s)) for i, (d, s) in enumerate(zip(days, soh))]
    rows.append(dict(id=999, vehicle_id="V", t_s=5, soh=None))
    rows.append(dict(id=1000, vehicle_id="W", t_s=5, soh=90.0))
    out = {r.vehicle_id: r for r in md.soh_forecast(telemetry_rows(spark, rows)).collect()}
    slope, intercept = np.polyfit(days, soh, 1)
    assert out["V"].points == len(days)
    assert out["V"].slope_per_day == pytest.approx(slope, rel=1e-6)
    assert out["V"].days_to_threshold > 0
    assert out["W"].slope_per_day is None and out["W"].forecast_cross_ms is None


def test_soh_forecast_of_steady_and_hardly_falling_health(spark):
    rows = [dict(id=i, vehicle_id="STEADY", t_s=86400 * i * i, soh=83.7) for i in range(100)]
    rows += [dict(id=1000 + i, vehicle_id="SLOW", t_s=8640000 * i, soh=90.0 - 1e-13 * i) for i in range(2)]
    out = {r.vehicle_id: r for r in md.soh_forecast(telemetry_rows(spark, rows).repartition(7)).collect()}
    assert out["STEADY"].slope_per_day == 0 and out["STEADY"].days_to_threshold is None
    # The crossing lies further ahead than milliseconds can tell.
    assert out["SLOW"].days_to_threshold > 1e15 and out["SLOW"].forecast_cross_ms is None


def test_temperature_outlier_is_flagged(spark):
    rng = np.random.default_rng(2)
    cur = rng.uniform(0, 100, 200)
    temp = 20 + 0.2 * cur + rng.normal(0, 0.5, 200)
    temp[57] += 15.0
    rows = [dict(id=i, vehicle_id="V", t_s=30 * i, current=float(c), battery_temp=float(x))
            for i, (c, x) in enumerate(zip(cur, temp))]
    flagged = [r.id for r in md.temp_anomalies(telemetry_rows(spark, rows)).collect()]
    assert flagged == [57]


def test_low_battery_labels_match_brute_force(spark):
    socs = [50, 30, 12, 9, 20, 15, 11, None, 8, 60, 55]
    gaps = [0, 600, 600, 600, 7200, 600, 1200, 600, 600, 600, 600]
    t_s, rows = 0, []
    for i, (s, g) in enumerate(zip(socs, gaps)):
        t_s += g
        rows.append(dict(id=i + 1, vehicle_id="V", t_s=t_s, soc=None if s is None else float(s), current=5.0,
                         battery_voltage=50.0))
    got = {r.id: r.label for r in md.low_battery_training_set(telemetry_rows(spark, rows), hot=[]).collect()}
    want = {}
    for i, r in enumerate(rows):
        if r["soc"] is None or r["soc"] < 10:
            continue
        nxt = next((q for q in rows[i + 1:] if q["soc"] is not None and q["soc"] < 10), None)
        want[r["id"]] = float(nxt is not None and nxt["t_s"] - r["t_s"] <= 3600)
    assert got == want


def test_usage_clusters_cover_every_vehicle(spark, data_root):
    from ampwise.plans import jobs

    d = f"{data_root}/sf0.001"
    out = jobs.usage_clusters(spark, d).collect()
    vehicles = read_telemetry(spark, f"{d}/telemetry.parquet").select("vehicle_id").distinct().count()
    assert len(out) == vehicles
    assert all(0 <= r.cluster < 4 and r.distance_to_centre >= 0 for r in out)


def test_low_battery_forecast_beats_chance_on_held_out_vehicles(spark, sf001):
    t = read_telemetry(spark, f"{sf001}/telemetry.parquet")
    pred, auc = md.low_battery_forecast(t)
    assert pred.count() > 0
    assert auc > 0.7


def test_heavy_alert_vehicles_meet_the_bounds(spark, sf001):
    from ampwise.operators import alerts as al

    alerts = al.alerts_log(read_telemetry(spark, f"{sf001}/telemetry.parquet"))
    exact = {r.vehicle_id: r["count"] for r in alerts.groupBy("vehicle_id").count().collect()}
    total = sum(exact.values())
    got = {r.vehicle_id: r for r in al.heavy_alert_vehicles(alerts, share=0.01).collect()}
    assert {v for v, n in exact.items() if n >= 0.01 * total} <= set(got)
    for v, r in got.items():
        assert exact[v] >= 0.005 * total
        assert exact[v] <= r.alert_count <= exact[v] + 0.005 * total
        assert r.share == pytest.approx(r.alert_count / total)


def test_daily_active_vehicles_close_to_exact(spark, sf001):
    from ampwise.functions.columns import utc_day

    t = read_telemetry(spark, f"{sf001}/telemetry.parquet")
    exact = {r.day: r.n for r in t.groupBy(utc_day("timestamp_ms").alias("day")).agg(
        F.countDistinct("vehicle_id").alias("n")).collect()}
    got = {r.day: r.active_vehicles for r in qu.approx_daily_active_vehicles(t).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= max(1, 0.05 * n), (d, got[d], n)


def test_power_quantiles_within_rank_error(spark, sf001):
    from ampwise.operators import energy as en

    t = read_telemetry(spark, f"{sf001}/telemetry.parquet")
    p = en.prepare_telemetry(t).where(F.col("power_w").isNotNull()).select("state", "power_w")
    values = {}
    for r in p.collect():
        values.setdefault(r.state, []).append(r.power_w)
    for r in qu.approx_power_quantiles_by_state(t).collect():
        v = np.sort(np.array(values[r.state]))
        assert r.samples == len(v)
        for q, got in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            # Many samples share one power (idle at 0 W): q must fall within the value's tie range.
            lo = np.searchsorted(v, got, side="left") / len(v)
            hi = np.searchsorted(v, got, side="right") / len(v)
            assert lo - 0.01 <= q <= hi + 0.01, (r.state, q, lo, hi)


def test_dedup_keeps_the_first_copy_of_each_reading(spark):
    rows = [dict(id=1, vehicle_id="V", t_s=0, soc=50.0), dict(id=2, vehicle_id="V", t_s=0, soc=50.0),
            dict(id=3, vehicle_id="V", t_s=0, soc=51.0), dict(id=4, vehicle_id="V", t_s=30, soc=None),
            dict(id=5, vehicle_id="V", t_s=30, soc=None), dict(id=6, vehicle_id="V ", t_s=30, soc=None),
            dict(id=7, vehicle_id="V", t_s=30, soc=float("nan")), dict(id=8, vehicle_id="V", t_s=30, soc=float("nan"))]
    t = telemetry_rows(spark, rows)
    assert sorted(r.id for r in qu.dedup_telemetry(t).collect()) == [1, 3, 4, 6, 7]
    rep = {r.vehicle_id: r for r in qu.repeated_snapshots(t).collect()}
    assert (rep["V"].samples, rep["V"].distinct_readings, rep["V"].repeated_rows, rep["V"].longest_group) == (7, 4, 3, 2)
