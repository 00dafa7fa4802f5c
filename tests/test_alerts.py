import pytest
from oracle import compare
from pyspark.sql import functions as F

from ampwise.functions.columns import decimal_text
from ampwise.operators import alerts as al
from helpers import telemetry_rows

# One vehicle sampled every 30 s; values sit on and just past every bound.
THRESHOLD_CASES = [
    (1, 10.0, 0.0, 50.0, 44.0, []),
    (2, 98.0, -5.0, 50.0, 58.0, []),
    (3, 9.5, 1.0, 25.0, 50.0, [("LOW_BATTERY", "9.5")]),
    (4, 99.0, -0.25, 25.0, 50.0, [("OVERCHARGING", "-0.25")]),
    (5, 99.0, 0.0, 25.0, 50.0, []),
    (6, 99.0, None, 25.0, 50.0, []),
    (7, 50.0, 1.0, 50.5, 50.0, [("OVERHEATING", "50.5")]),
    (8, 50.0, 1.0, 25.0, 58.5, [("VOLTAGE_OUT_OF_RANGE", "58.5")]),
    (9, 5.0, 1.0, 55.0, 43.0, [("LOW_BATTERY", "5.0"), ("OVERHEATING", "55.0"), ("VOLTAGE_OUT_OF_RANGE", "43.0")]),
    (10, None, None, None, None, []),
    (11, float("nan"), -1.0, float("nan"), float("nan"), []),
]


def test_threshold_rules(spark):
    rows = [dict(id=i, vehicle_id="V", t_s=30 * i, soc=s, current=c, battery_temp=t, battery_voltage=v)
            for i, s, c, t, v, _ in THRESHOLD_CASES]
    got = sorted((r.id, r.alert_type, r.alert_value) for r in al.threshold_alerts(telemetry_rows(spark, rows)).collect())
    want = sorted((i, a, v) for i, *_, alerts in THRESHOLD_CASES for a, v in alerts)
    assert got == want


def _temps(pattern):
    return [None if ch == "n" else 20.0 for ch in pattern]


@pytest.mark.parametrize("hot", [[], ["D"]])
def test_sensor_offline_streaks(spark, hot):
    patterns = {"A": "nnnnnnnnn", "B": "nnnnnnnnnn", "C": "vnnnnnnnnn", "D": "nnnnnnnnnvnnnnnnnnnnnnv"}
    rows, ids = [], {}
    n = 0
    for v, p in patterns.items():
        for pos, temp in enumerate(_temps(p), start=1):
            n += 1
            ids[n] = (v, pos)
            rows.append(dict(id=n, vehicle_id=v, t_s=30 * pos, battery_temp=temp))
    got = al.sensor_offline_alerts(telemetry_rows(spark, rows), hot=hot, hot_buckets=3).collect()
    positions = sorted(ids[r.id] for r in got)
    assert positions == [("B", 10), ("D", 20), ("D", 21), ("D", 22)]
    assert {r.alert_value for r in got} == {"NA"}
    assert sorted(r.streak for r in got if r.vehicle_id == "D") == [10, 11, 12]
    episodes = al.sensor_offline_episodes(telemetry_rows(spark, rows), hot=hot).collect()
    assert sorted((r.vehicle_id, r.samples, r.alerts) for r in episodes) == [("B", 10, 1), ("D", 12, 3)]


def test_decimal_text(spark):
    vals = [5.0, -0.25, 50.5, 0.0001, -0.00012, 1.0e7, 123456789.125, 255.0, 0.1 + 0.2, -40.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r.t for r in df.select(decimal_text("x").alias("t")).collect()]
    assert got == ["5.0", "-0.25", "50.5", "0.0001", "-0.00012", "10000000.0", "123456789.125", "255.0",
                   "0.30000000000000004", "-40.0"]


def test_alert_episodes(spark):
    socs = [5.0, 6.0, 50.0, 4.0, None, 3.0]
    rows = [dict(id=i + 1, vehicle_id="V", t_s=30 * i, soc=s) for i, s in enumerate(socs)]
    ep = al.alert_episodes(telemetry_rows(spark, rows), hot=[]).where(F.col("alert_type") == "LOW_BATTERY")
    got = sorted((r.start_id, r.samples, r.min_value, r.max_value) for r in ep.collect())
    assert got == [(1, 2, 5.0, 6.0), (4, 1, 4.0, 4.0), (6, 1, 3.0, 3.0)]


@pytest.mark.parametrize("name", ["threshold", "offline", "log"])
def test_matches_reference_sql(spark, sf001, name):
    from ampwise.sources.tables import read_telemetry

    t = read_telemetry(spark, f"{sf001}/telemetry.parquet")
    df, sql = {
        "threshold": (al.threshold_alerts(t), al.THRESHOLD_ALERTS_SQL),
        "offline": (al.sensor_offline_alerts(t), al.SENSOR_OFFLINE_ALERTS_SQL),
        "log": (al.alerts_log(t), al.ALERTS_LOG_SQL),
    }[name]
    assert compare(df, sql, sf001) == []


def test_summary_counts_add_up(spark, sf001):
    from ampwise.sources.tables import read_telemetry

    t = read_telemetry(spark, f"{sf001}/telemetry.parquet")
    log = al.alerts_log(t)
    total = al.alerts_summary(log).agg(F.sum("alert_count")).first()[0]
    assert total == log.count()


def test_alerts_summary_csv_in_position_order(spark, sf001):
    import glob

    from ampwise.plans import jobs
    from ampwise.plans.workspace import shared_root

    before = set(glob.glob(f"{shared_root(spark)}/ampwise-runs/alerts_summary/*"))
    ranked = jobs.alerts_summary(spark, sf001)
    (run,) = set(glob.glob(f"{shared_root(spark)}/ampwise-runs/alerts_summary/*")) - before
    parts = sorted(glob.glob(f"{run}/alerts_summary/part-*.csv"))
    lines = [ln.rstrip("\n") for p in parts for ln in open(p)]
    header = lines[0]
    assert header == "alert_type,vehicle_id,alert_count,position"
    positions = [int(ln.rsplit(",", 1)[1]) for ln in lines if ln != header]
    assert positions == list(range(1, ranked.count() + 1))


def test_threshold_scan_is_pruned_and_filtered(spark, sf001):
    from ampwise.sources.tables import read_telemetry

    al.threshold_alerts(read_telemetry(spark, f"{sf001}/telemetry.parquet")).createOrReplaceTempView("threshold_plan")
    plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM threshold_plan").first()[0]
    scan = plan[plan.index("Scan parquet"):]
    assert "PushedFilters: [Or(" in scan
    read_schema = scan[scan.index("ReadSchema"):].split("\n")[0]
    assert "soh" not in read_schema and "created_at" not in read_schema
