"""How often jobs read telemetry, and where busy vehicles are split. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from ampwise.operators import alerts as al
from ampwise.operators import daily_state as ds
from ampwise.operators import energy as en
from ampwise.operators import sequence
from ampwise.operators.sequence import BUCKET, heavy_keys, ordered_scan, time_bucket
from ampwise.plans import restatements
from ampwise.sources.tables import distinct_calls
from helpers import telemetry_rows

DAY = 86_400


@pytest.mark.parametrize("job", [en.interval_energy, al.sensor_offline_alerts])
def test_samples_are_read_once(spark, tmp_path, job):
    rows = [dict(id=i, vehicle_id=f"V{i % 3}", t_s=9_000 * i, battery_voltage=50.0, current=float(i % 5 - 2)) for i in range(90)]
    telemetry_rows(spark, rows).write.parquet(f"{tmp_path}/t")
    found = job(spark.read.parquet(f"{tmp_path}/t"), hot=[])
    assert len(found.collect()) > 20
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_a_busy_day_makes_a_vehicle_busy_whatever_the_table_holds(spark):
    # A has many rows spread over days; B as many on one day.
    rows = [dict(id=i, vehicle_id="A", t_s=i * DAY // 4) for i in range(100)] + [dict(id=200 + i, vehicle_id="B", t_s=DAY * 50 + i) for i in range(100)]
    t = telemetry_rows(spark, rows)
    assert heavy_keys(t, "vehicle_id", min_rows=50, bucket=time_bucket("timestamp_ms")) == ["B"]
    scanned = ordered_scan(t, "vehicle_id", ("timestamp_ms", "id"), seq="n", keep_bucket=True, hot_min_rows=50, hot_buckets=5)
    sizes = scanned.groupBy("vehicle_id", BUCKET).count().groupBy("vehicle_id").agg(F.max("count").alias("most"))
    assert all(r.most < 50 for r in sizes.collect())
    assert scanned.where("vehicle_id = 'B'").agg(F.countDistinct("n"), F.max("n")).first() == (100, 100)


def test_day_summaries_sort_samples_once_and_cut_up_busy_days_alike(spark, tmp_path, monkeypatch):
    rows = [dict(id=i, vehicle_id=f"V{i % 2}", t_s=(i * 997 if i % 2 else i * 300), battery_voltage=50.0, current=float(i % 5 - 2),
                 soc=float(i % 50), battery_temp=None if i % 40 < 25 else 20.0) for i in range(600)]
    telemetry_rows(spark, rows).write.parquet(f"{tmp_path}/t")
    t = spark.read.parquet(f"{tmp_path}/t")
    found = ds.summarize(ds.scan_days(t))
    want = {(r.vehicle_id, r.event_date): r.asDict(recursive=True) for r in found.collect()}
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    assert plan.count("FileScan") == 1 and "SortAggregate" not in plan
    monkeypatch.setattr(sequence, "HOT_MIN_ROWS", 100)
    cut = ds.summarize(ds.scan_days(t)).collect()
    assert len(cut) == len(want) and all(r.asDict(recursive=True) == want[r.vehicle_id, r.event_date] for r in cut)


def test_energy_of_days_is_summed_by_hash(spark):
    """Sorting all samples of a task once more to sum them up would take as much memory again."""
    rows = [dict(id=i, vehicle_id=f"V{i % 3}", t_s=9_000 * i, battery_voltage=50.0, current=float(i % 5 - 2)) for i in range(90)]
    for found in (en.interval_sums(telemetry_rows(spark, rows), hot=[]), restatements.arrivals(telemetry_rows(spark, rows))):
        assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_last_arrival_of_a_day_by_time_then_id(spark):
    rows = [dict(id=i, vehicle_id="A", t_s=t, battery_voltage=float(i)) for i, t in [(5, 100), (7, 100), (9, 50), (-3, DAY + 2), (-8, DAY + 2), (1, -5), (2, -6)]]
    found = restatements.arrivals(telemetry_rows(spark, rows)).collect()
    assert [(r.id, r.battery_voltage) for r in sorted(found, key=lambda r: r.day)] == [(1, 1.0), (7, 7.0), (-3, -3.0)]


def test_calls_are_dealt_out_before_copies_are_dropped(spark):
    calls = spark.createDataFrame([(i % 50, f"body {i % 50}") for i in range(100)], "request_seq bigint, body string")
    found = distinct_calls(calls)
    assert found.count() == 50
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("SortAggregate") < plan.index("Exchange")
