"""Live views fed batch by batch, with late rows that split and extend
silent runs and reopen intervals on earlier days, against the batch jobs
over all rows."""

import math

from ampwise.operators import alerts as al
from ampwise.operators import daily_state as ds
from ampwise.operators import energy as en
from ampwise.operators import sequence
from ampwise.sources.store import Store
from ampwise.streaming import live
from helpers import telemetry_rows

DAY_S = 86_400


def _series(vehicle, first_id, start_s, temps, current=5.0):
    """One sample every 30 s; temps: 'n' for a missing reading, 'v' for one."""
    return [dict(id=first_id + i, vehicle_id=vehicle, t_s=start_s + 30 * i, battery_voltage=50.0,
                 current=current if i % 7 else -current, battery_temp=None if ch == "n" else 25.0)
            for i, ch in enumerate(temps)]


BATCHES = [
    # Day 0 and day 1 for A and B; A ends day 0 in a silent run carried into day 1.
    _series("A", 1, 0, "vnnnnnn") + _series("A", 100, DAY_S, "nnnnnnvnn") + _series("B", 200, 0, "v" * 5),
    # Day 2 for A extends nothing yet; C appears.
    _series("A", 300, 2 * DAY_S, "nnnnnnnnnnnn") + _series("C", 400, 10, "nnnnnnnnnnnnn", current=30.0),
    # Late rows: a reading inside A's day-0 run, a silent row late on day 1, and B's earlier day.
    [dict(id=500, vehicle_id="A", t_s=75, battery_temp=30.0, battery_voltage=49.0, current=-20.0),
     dict(id=501, vehicle_id="A", t_s=DAY_S + 20, battery_temp=None, battery_voltage=50.0, current=2.0),
     dict(id=502, vehicle_id="A", t_s=3 * DAY_S, battery_temp=None)]
    + _series("B", 600, -DAY_S, "nnnnnnnnnnnn"),
]


def _land(spark, root):
    for i, rows in enumerate(BATCHES):
        telemetry_rows(spark, rows).coalesce(1).write.parquet(f"{root}/landing/f{i:03d}")
    every = [r for rows in BATCHES for r in rows]
    return telemetry_rows(spark, every)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _same(rows_a, rows_b):
    a, b = sorted(rows_a), sorted(rows_b)
    return len(a) == len(b) and all(all(_close(x, y) for x, y in zip(ra, rb)) for ra, rb in zip(a, b))


def test_tail_streams_match_batch(spark, tmp_path):
    root = str(tmp_path)
    all_rows = _land(spark, root)
    src = f"{root}/landing/*"
    live.vehicle_day_stream(spark, src, f"{root}/live", f"{root}/ck", files_per_trigger=1)

    cols = ["id", "vehicle_id", "streak"]
    got = live.read_offline_alerts(spark, f"{root}/live").select(*cols).collect()
    want = al.sensor_offline_alerts(all_rows, hot=[]).select(*cols).collect()
    assert len(want) > 0
    assert _same([tuple(r) for r in got], [tuple(r) for r in want])

    cols = ["alert_type", "vehicle_id", "alert_count"]
    got = live.read_alert_counts(spark, f"{root}/live").select(*cols).collect()
    want = al.alerts_summary(al.alerts_log(all_rows, hot=[])).select(*cols).collect()
    assert _same([tuple(r) for r in got], [tuple(r) for r in want])

    cols = ["hour", "vehicles", "samples", "charged_kwh", "discharged_kwh"]
    got = live.read_hourly_energy(spark, f"{root}/live").select(*cols).collect()
    want = en.hourly_fleet_energy(all_rows, hot=[]).select(*cols).collect()
    assert _same([tuple(r) for r in got], [tuple(r) for r in want])

    got = live.read_live_energy(spark, f"{root}/live").collect()
    want = en.vehicle_energy(all_rows, hot=[]).collect()
    assert _same([tuple(r) for r in got], [tuple(r) for r in want])


def test_replayed_batch_changes_nothing(spark, tmp_path):
    """Running the same stream again from its checkpoint adds nothing."""
    root = str(tmp_path)
    _land(spark, root)
    src = f"{root}/landing/*"
    live.vehicle_day_stream(spark, src, f"{root}/off", f"{root}/ck", files_per_trigger=1)
    first = sorted(tuple(r) for r in live.read_offline_alerts(spark, f"{root}/off").collect())
    live.vehicle_day_stream(spark, src, f"{root}/off", f"{root}/ck", files_per_trigger=1)
    again = sorted(tuple(r) for r in live.read_offline_alerts(spark, f"{root}/off").collect())
    assert first == again


def test_late_rows_read_only_their_own_day(spark, tmp_path, monkeypatch):
    """Rows in order read no earlier samples; a late one, or one with a bogus old date, only those of its day."""
    path, asked = str(tmp_path / "live"), []
    read = Store.read

    def noted(self, table, partitions=None, schema=None):
        if table == live.SAMPLES:
            asked.append(sorted(map(str, partitions)))
        return read(self, table, partitions, schema)

    monkeypatch.setattr(Store, "read", noted)
    batches = [_series("A", 1, 0, "nnnnnn") + _series("A", 20, DAY_S, "nnnnnnn"), _series("A", 40, DAY_S + 3_600, "nv") + _series("B", 50, 0, "n"),
               [dict(id=60, vehicle_id="A", t_s=-9_000 * DAY_S, battery_temp=1.0)], [dict(id=61, vehicle_id="A", t_s=DAY_S + 45, battery_temp=None)]]
    for k, rows in enumerate(batches):
        live.advance(telemetry_rows(spark, rows), k, path)
        written = [p for p in Store(spark, path).pieces(live.DAYS)]
        assert len(written) == [2, 4, 5, 6][k]
    assert asked == [["2024-01-02"]]
    live.advance(telemetry_rows(spark, batches[0]), 3, path)  # a replay

    every = telemetry_rows(spark, [r for rows in batches for r in rows])
    cols = ["id", "vehicle_id", "streak"]
    want = [tuple(r) for r in al.sensor_offline_alerts(every, hot=[]).select(*cols).collect()]
    assert len(want) > 5 and _same([tuple(r) for r in live.read_offline_alerts(spark, path).select(*cols).collect()], want)
    assert _same([tuple(r) for r in live.read_live_energy(spark, path).collect()], [tuple(r) for r in en.vehicle_energy(every, hot=[]).collect()])


def test_samples_are_summed_up_before_they_are_kept(spark, tmp_path, monkeypatch):
    """What a batch keeps between its steps grows with hours and silent samples, not with all samples."""
    kept, advance = [], ds.advance

    def noted(*args):
        found = advance(*args)
        kept.extend(df.count() for df in found[2])
        return found

    monkeypatch.setattr(ds, "advance", noted)
    live.advance(telemetry_rows(spark, _series("A", 1, 0, "v" * 600)), 0, str(tmp_path / "live"))
    assert kept and max(kept) < 30


def test_busy_days_are_cut_up_with_the_same_views(spark, tmp_path, monkeypatch):
    """Days of many samples, some late, some with the time of the last one and a smaller id."""
    monkeypatch.setattr(sequence, "HOT_MIN_ROWS", 12)
    path = str(tmp_path / "live")
    same_time = [[dict(id=i, vehicle_id="D", t_s=500, battery_voltage=float(i % 7), current=9.0)] for i in (705, 701)]
    batches = [*BATCHES, *same_time]
    for k, rows in enumerate(batches):
        live.advance(telemetry_rows(spark, rows), k, path)
    every = telemetry_rows(spark, [r for rows in batches for r in rows])
    want = al.sensor_offline_alerts(every, hot=[]).select("id", "vehicle_id", "streak").collect()
    assert want and _same([tuple(r) for r in live.read_offline_alerts(spark, path).select("id", "vehicle_id", "streak").collect()], [tuple(r) for r in want])
    assert _same([tuple(r) for r in live.read_live_energy(spark, path).collect()], [tuple(r) for r in en.vehicle_energy(every, hot=[]).collect()])
    cols = ["hour", "vehicles", "samples", "charged_kwh", "discharged_kwh"]
    assert _same([tuple(r) for r in live.read_hourly_energy(spark, path).select(*cols).collect()],
                 [tuple(r) for r in en.hourly_fleet_energy(every, hot=[]).select(*cols).collect()])
