"""Battery figures without reference SQL, against plain versions over small series."""

import random

import numpy as np
import pytest
from helpers import BASE_MS, by_key, response_rows, telemetry_rows

from ampwise.operators import battery as bt
from ampwise.operators import ingest as ig
from ampwise.plans import jobs
from ampwise.sources.store import Store


def plain_cycles(values):
    """Removes one closed cycle at a time, searching from the start."""
    v = [x for k, x in enumerate(values) if not k or x != values[k - 1]]
    v = [x for k, x in enumerate(v) if k in (0, len(v) - 1) or (x - v[k - 1]) * (v[k + 1] - x) < 0]
    found = []
    k = 0
    while k + 3 < len(v):
        a, b, c, d = v[k : k + 4]
        if abs(b - c) <= min(abs(a - b), abs(c - d)):
            found.append(abs(b - c))
            del v[k + 1 : k + 3]
            k = 0
        else:
            k += 1
    return found, [abs(x - y) for x, y in zip(v, v[1:])]


@pytest.mark.parametrize("hot", [[], ["A"]])
def test_cycle_depths(spark, hot):
    rng = random.Random(3)
    series = {"A": [rng.choice([None, float("nan"), 255.0, *map(float, range(101))]) for _ in range(400)],
              "B": [float(rng.randint(40, 60)) for _ in range(150)], "C": [50.0] * 5}
    rows = [{"id": 1000 * i + k, "vehicle_id": v, "t_s": 3600 * (k // 2), "soc": x}
            for i, (v, xs) in enumerate(series.items()) for k, x in enumerate(xs)]
    rng.shuffle(rows)
    want = {}
    for v, xs in series.items():
        whole, half = plain_cycles([x for x in xs if x is not None and 0 <= x <= 100])
        for weight, depths in ((1.0, whole), (0.5, half)):
            for d in depths:
                n, total = want.get((v, min(d // 10 * 10, 90)), (0, 0))
                want[v, min(d // 10 * 10, 90)] = n + weight, total + weight * d / 100
    got = {(r.vehicle_id, r.depth_from): (r.cycles, r.full_equivalents)
           for r in bt.cycle_depths(telemetry_rows(spark, rows), hot=hot).collect()}
    assert set(got) == set(want)
    assert all(np.allclose(got[k], want[k]) for k in want)


def test_peak_charging_load(spark):
    rng = random.Random(5)
    rows, at = [], {}
    for v in "ABCD":
        t = 86_400 - 3000
        for k in range(60):
            t += rng.choice([0, 30, 45, 300, 601])
            rows.append({"id": len(rows), "vehicle_id": v, "t_s": t, "current": rng.choice([-10.0, -10.0, -20.0, 0.0]),
                         "battery_voltage": rng.choice([50.0, 52.0, None])})
    for a, b in zip(rows, rows[1:]):
        if a["vehicle_id"] == b["vehicle_id"] and b["current"] < -0.5 and b["t_s"] - a["t_s"] <= 600:
            known = a["battery_voltage"] and b["battery_voltage"]
            load = (a["battery_voltage"] * abs(a["current"]) + b["battery_voltage"] * abs(b["current"])) / 2 if known else 0.0
            for s in range(a["t_s"], b["t_s"]):
                n, total = at.get(s, (0, 0.0))
                at[s] = n + 1, total + load
    want = {}
    for day in {s // 86_400 for s in at}:
        own = {s: x for s, x in at.items() if s // 86_400 == day}
        top = max(n for n, _ in own.values())
        want[day] = top, BASE_MS + 1000 * min(s for s, (n, _) in own.items() if n == top), max(x for _, x in own.values()) / 1000
    got = {(r.day.toordinal(), r.peak_vehicles, r.peak_from_ms): r.peak_load_kw for r in bt.peak_charging_load(telemetry_rows(spark, rows)).collect()}
    assert len(want) == 2
    assert sorted(k[1:] for k in got) == sorted(w[:2] for w in want.values())
    assert np.allclose(sorted(got.values()), sorted(w[2] for w in want.values()))


def test_cell_imbalance(spark):
    # Made-up bodies.
    cells = ['[3.5, "3.25", null, 3.25, true]', "[3.0, 3.5]", "[3.1]", '"none"', "[3.0, \"x\"]"]
    rows = [{"request_seq": k, "fetched_at_ms": 100 - k, "body": '{"data": {"cell_voltages": {"value": %s}}}' % c} for k, c in enumerate(cells)]
    rows += [rows[1], {"request_seq": 9, "vehicle_id": "V2", "body": '{"data": {"cell_voltages": [3.0, 3.5]}}'}]
    got = by_key(ig.cell_imbalance(response_rows(spark, rows)), "vehicle_id")
    assert got == {"V1": {"vehicle_id": "V1", "readings": 2, "latest_ms": 100, "latest_spread_v": 0.25, "latest_weakest_cell": 2, "max_spread_v": 0.5}}


def test_ledger_lasts(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    first = jobs.alert_ledger(spark, folder, str(tmp_path))
    again = jobs.alert_ledger(spark, folder, str(tmp_path))
    assert not first.where("status = 'NEW'").isEmpty()
    assert again.where("status = 'NEW'").isEmpty()
    assert again.where("stored_rows > 0").count() == first.count()


def test_rebuild_from_landing_repeats(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    first = jobs.rebuild_from_landing(spark, folder, str(tmp_path))
    stored = [Store(spark, f"{tmp_path}/{t}").read("rows").count() for t in ("telemetry", "distance", "rejects")]
    again = jobs.rebuild_from_landing(spark, folder, str(tmp_path))
    assert stored == [Store(spark, f"{tmp_path}/{t}").read("rows").count() for t in ("telemetry", "distance", "rejects")]
    assert first.count() == Store(spark, f"{tmp_path}/telemetry").read("rows").select("vehicle_id").distinct().count() > 0
    counts = ["vehicle_id", "alert_count"]
    assert sorted(map(tuple, first.select(*counts).collect())) == sorted(map(tuple, again.select(*counts).collect()))
