"""Stores: idempotent ingest, keyed merges, window backfill, compaction and
the incremental energy summary, on hand-made tables in a scratch folder."""

import math

from pyspark.sql import functions as F

from ampwise.operators import alerts as al
from ampwise.operators import daily_state as ds
from ampwise.operators import energy as en
from ampwise.plans import stores
from helpers import distance_rows, response_rows, telemetry_rows

OK = '{"data":{"soc":{"value":%d,"timestamp":%d},"battery_voltage":{"value":50,"timestamp":%d}}}'


def _calls(spark, n, start_seq=1, soc=50):
    rows = [dict(request_seq=start_seq + i, fetched_at_ms=1_000 * (start_seq + i),
                 body=OK % (soc, 1_000 * (start_seq + i), 1_000 * (start_seq + i))) for i in range(n)]
    rows.append(dict(request_seq=start_seq + n, body="{broken"))
    return response_rows(spark, rows)


def _multiset(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ingest_batch_is_idempotent(spark, tmp_path):
    store, rejects = str(tmp_path / "telemetry"), str(tmp_path / "rejects")
    calls = _calls(spark, 5)
    first = stores.ingest_batch(calls, "telemetry", store, rejects)
    assert first.count() == 5
    again = stores.ingest_batch(calls.unionByName(calls), "telemetry", store, rejects)
    assert again.count() == 5
    assert stores.read_rejects(spark, rejects).count() == 1
    more = stores.ingest_batch(_calls(spark, 3, start_seq=20), "telemetry", store, rejects)
    assert more.count() == 8


def test_merge_by_key_replaces_and_inserts_once(spark, tmp_path):
    path = str(tmp_path / "telemetry")
    base = telemetry_rows(spark, [dict(id=i, vehicle_id="V", t_s=30 * i, soc=50.0) for i in range(1, 6)])
    stores.init_store(base, path, "telemetry")
    incoming = telemetry_rows(spark, [dict(id=3, vehicle_id="V", t_s=90, soc=7.0),
                                      dict(id=3, vehicle_id="V", t_s=90, soc=7.0),
                                      dict(id=9, vehicle_id="V", t_s=500, soc=60.0)])
    merged = stores.merge_by_key(path, incoming, "telemetry")
    got = {r.id: r.soc for r in merged.collect()}
    assert got == {1: 50.0, 2: 50.0, 3: 7.0, 4: 50.0, 5: 50.0, 9: 60.0}
    held = _multiset(merged, ["id", "timestamp_ms", "soc", "created_at"])
    # A second identical merge leaves the store as it was.
    again = stores.merge_by_key(path, incoming, "telemetry")
    assert _multiset(again, ["id", "timestamp_ms", "soc", "created_at"]) == held


def test_backfill_replaces_exactly_the_window(spark, tmp_path):
    store, rejects = str(tmp_path / "telemetry"), str(tmp_path / "rejects")
    stores.ingest_batch(_calls(spark, 6, soc=50), "telemetry", store, rejects)
    fixed = _calls(spark, 6, soc=80)
    out = stores.backfill_window(fixed, store, 3_000, 5_000)
    got = {r.id: r.soc for r in out.collect()}
    assert got == {1: 50.0, 2: 50.0, 3: 80.0, 4: 80.0, 5: 50.0, 6: 50.0}


def test_compaction_keeps_rows(spark, tmp_path):
    t = telemetry_rows(spark, [dict(id=i, vehicle_id="V", t_s=40_000 * i, soc=float(i)) for i in range(1, 8)])
    out = stores.compact_by_date(t, str(tmp_path / "c"))
    assert _multiset(out, ["id", "soc"]) == _multiset(t, ["id", "soc"])
    assert out.select(stores.DATE).distinct().count() > 1


def test_incremental_summary_equals_full_recompute(spark):
    # Base rows, then an increment with a late row inside each series and a new vehicle.
    base = [dict(id=i, vehicle_id="A", t_s=60 * i, battery_voltage=50.0, current=float(10 - 3 * i)) for i in range(1, 8)]
    base += [dict(id=20 + i, vehicle_id="B", t_s=60 * i, battery_voltage=48.0, current=5.0) for i in range(1, 5)]
    inc = [dict(id=40, vehicle_id="A", t_s=150, battery_voltage=52.0, current=-12.0),
           dict(id=41, vehicle_id="A", t_s=900, battery_voltage=50.0, current=1.0),
           dict(id=42, vehicle_id="B", t_s=30, battery_voltage=None, current=5.0),
           dict(id=43, vehicle_id="C", t_s=10, battery_voltage=50.0, current=2.0)]
    tb, ti = telemetry_rows(spark, base), telemetry_rows(spark, inc)
    d = distance_rows(spark, [dict(id=1, vehicle_id="A", t_s=400, distance_km=3.0)])
    days = stores.summarize_days(tb)
    store = stores.with_event_date(tb)
    folded = stores.state_to_summary(ds.vehicle_totals(stores.fold_days(days, store, ti)), d)
    full = en.energy_summary(tb.unionByName(ti), d)
    a = {r.vehicle_id: r for r in folded.collect()}
    b = {r.vehicle_id: r for r in full.collect()}
    assert set(a) == set(b) == {"A", "B", "C"}
    for v in b:
        for c in en.SUMMARY_COLUMNS[1:]:
            x, y = a[v][c], b[v][c]
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12), (v, c, x, y)


def test_alert_store_merge_holds_each_alert_once(spark, tmp_path):
    store = str(tmp_path / "alerts")
    t = telemetry_rows(spark, [dict(id=i, vehicle_id="V", t_s=30 * i, soc=5.0, battery_temp=60.0) for i in range(1, 5)])
    for _ in range(2):
        stores.append_alerts(al.alerts_log(t.where(F.col("id") <= 2)), store)
    fresh = al.alerts_log(t)
    want = _multiset(fresh, al.ALERT_COLUMNS)
    merged = stores.replace_alerts(store, fresh)
    assert _multiset(merged, al.ALERT_COLUMNS) == want
    again = stores.replace_alerts(store, fresh)
    assert _multiset(again, al.ALERT_COLUMNS) == want
