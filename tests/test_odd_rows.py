"""The jobs over the small tables with NULLs, repeated rows, repeated keys,
padded vehicle ids and one vehicle holding almost half of all rows."""

import os

import pytest
from oracle import compare

from ampwise.operators import alerts as al
from ampwise.operators import energy as en
from ampwise.operators.sequence import heavy_keys, time_bucket
from ampwise.plans import jobs
from ampwise.sources.tables import read_distance, read_telemetry
from test_jobs_sql import CASES

MORE = {
    "interval_energy": en.INTERVAL_ENERGY_SQL,
    "latest_distance": en.LATEST_DISTANCE_SQL,
    "threshold_alerts": al.THRESHOLD_ALERTS_SQL,
    "sensor_offline_alerts": al.SENSOR_OFFLINE_ALERTS_SQL,
}


@pytest.fixture(scope="module")
def odd(data_root):
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables")
    return path


@pytest.mark.parametrize("name", sorted({**CASES, **MORE}))
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    sql = {**CASES, **MORE}[name]
    assert compare(getattr(jobs, name)(spark, odd), sql, odd) == []


def test_summary_with_busy_vehicle_buckets(spark, odd):
    t = read_telemetry(spark, f"{odd}/telemetry.parquet")
    d = read_distance(spark, f"{odd}/distance_travelled.parquet")
    # Vehicles with some ten rows on a day count as busy here, to split them at this size.
    busy = {"hot_min_rows": 10}
    assert heavy_keys(t, "vehicle_id", min_rows=10, bucket=time_bucket("timestamp_ms"))
    out = en.energy_summary(t, d, **busy)
    assert compare(out, en.ENERGY_SUMMARY_SQL, odd) == []
    offline = al.sensor_offline_alerts(t, **busy)
    assert compare(offline, al.SENSOR_OFFLINE_ALERTS_SQL, odd) == []
