"""Reports over landed API calls, on hand-made calls (bodies made up for the test)."""

import datetime as dt

import pytest

from ampwise.operators import ingest as ig
from helpers import by_key, response_rows, telemetry_rows

ROSTER = '{"status":"SUCCESS","data":[%s]}'
DAY = 86_400_000


def _roster(*vehicles):
    return ROSTER % ",".join('{"vehicleno":"%s"}' % v for v in vehicles)


def _can(soc_ts, soc=50, temp=None):
    t = "" if temp is None else ',"battery_temp":{"value":%s,"timestamp":%d}' % (temp, soc_ts)
    return '{"data":{"soc":{"value":%s,"timestamp":%d}%s}}' % (soc, soc_ts, t)


def test_roster_membership(spark):
    rows = [
        dict(request_seq=1, cycle_id=1, endpoint="roster", vehicle_id=None, fetched_at_ms=100, body=_roster("V1", "V2", "V1")),
        dict(request_seq=1, cycle_id=1, endpoint="roster", vehicle_id=None, fetched_at_ms=100, body=_roster("V1", "V2", "V1")),
        dict(request_seq=5, cycle_id=2, endpoint="roster", vehicle_id=None, fetched_at_ms=900, body=_roster("V1")),
        dict(request_seq=9, cycle_id=3, endpoint="roster", vehicle_id=None, fetched_at_ms=1500,
             body='{"status":"FAILURE","data":[{"vehicleno":"V3"}]}'),
        dict(request_seq=12, cycle_id=4, endpoint="roster", vehicle_id=None, fetched_at_ms=2000, body=_roster("v1 ")),
    ]
    got = by_key(ig.roster_membership(response_rows(spark, rows)), "vehicle_id")
    assert set(got) == {"V1", "V2", "v1 "}
    v1 = got["V1"]
    assert (v1["entries"], v1["cycles_listed"], v1["doubled_cycles"], v1["first_ms"], v1["last_ms"]) == (3, 2, 1, 100, 900)
    assert (got["V2"]["entries"], got["V2"]["doubled_cycles"]) == (1, 0)


def test_failure_breakdown_first_matching_class(spark):
    rows = [
        dict(request_seq=1, error="timeout", http_status=None, body=None),
        dict(request_seq=2, http_status=503, body='{"data":{}}'),
        dict(request_seq=3, body="<html>"),
        dict(request_seq=4, body='{"status":"FAILURE"}'),
        dict(request_seq=5, body='{"data":null}'),
        dict(request_seq=6, body=_can(1000)),
        dict(request_seq=6, body=_can(1000)),
        dict(request_seq=7, body='{"data":{"soc":{"value":NaN,"timestamp":5}}}'),
        dict(request_seq=8, endpoint="distance", collection="distance", body='{"data":null}', start_time=0, end_time=5),
        dict(request_seq=9, fetched_at_ms=DAY + 5, body=_can(DAY)),
    ]
    out = {(r.endpoint, r.day): r.asDict() for r in ig.response_failure_breakdown(response_rows(spark, rows)).collect()}
    d0, d1 = dt.date(1970, 1, 1), dt.date(1970, 1, 2)
    can0 = out[("can_latest", d0)]
    assert [can0[k] for k in ("calls", "transport", "http_error", "unreadable", "reported_failure", "bad_data", "succeeded")] \
        == [7, 1, 1, 1, 1, 1, 2]
    assert out[("distance", d0)]["succeeded"] == 1
    assert out[("can_latest", d1)]["calls"] == 1


def test_metric_coverage_and_fallback_time(spark):
    rows = [
        dict(request_seq=1, body=_can(1000, temp=30)),
        dict(request_seq=2, body='{"data":{"soc":{"value":40,"timestamp":0}}}'),
        dict(request_seq=3, body='{"data":{"current":{"value":3,"timestamp":7}}}'),
        dict(request_seq=4, vehicle_id="V2", body='{"status":"FAILURE"}'),
    ]
    got = by_key(ig.can_metric_coverage(response_rows(spark, rows)), "vehicle_id")
    assert set(got) == {"V1"}
    v = got["V1"]
    assert (v["calls"], v["with_soc"], v["with_temp"], v["with_current"], v["with_soh"], v["fallback_time"]) == (3, 2, 1, 1, 0, 2)


def test_stale_snapshots_match_null_with_null(spark):
    rows = [
        dict(request_seq=1, fetched_at_ms=1000, body=_can(500)),
        dict(request_seq=2, fetched_at_ms=2000, body=_can(500)),
        dict(request_seq=3, fetched_at_ms=3000, body=_can(700)),
        dict(request_seq=4, fetched_at_ms=4000, body=_can(700)),
        dict(request_seq=5, fetched_at_ms=5000, body=_can(700, soc=51)),
        dict(request_seq=6, fetched_at_ms=6000, vehicle_id="V2", body=_can(700)),
    ]
    got = by_key(ig.stale_snapshot_rate(response_rows(spark, rows), hot=[]), "vehicle_id")
    assert (got["V1"]["calls"], got["V1"]["stale_calls"], got["V1"]["stale_share"]) == (5, 2, 0.4)
    assert (got["V2"]["calls"], got["V2"]["stale_calls"]) == (1, 0)


def test_reconcile_with_the_telemetry_store(spark):
    base_ms = 1704067200000
    calls = response_rows(spark, [dict(request_seq=1, body=_can(base_ms)), dict(request_seq=2, body=_can(base_ms + 30_000)),
                                  dict(request_seq=3, body="{broken")])
    store = telemetry_rows(spark, [dict(id=10, vehicle_id="V1", t_s=0), dict(id=11, vehicle_id="V1", t_s=0),
                                   dict(id=12, vehicle_id="v1", t_s=30)])
    got = by_key(ig.telemetry_vs_landing(calls, store), "request_seq")
    assert set(got) == {1, 2}
    assert (got[1]["matching_rows"], got[1]["in_telemetry"]) == (2, True)
    assert (got[2]["matching_rows"], got[2]["in_telemetry"]) == (0, False)


def test_distance_cycle_summary(spark):
    dist_ok = '{"data":{"distance":12.5}}'
    rows = [
        dict(request_seq=1, cycle_id=7, collection="distance", endpoint="roster", vehicle_id=None, body=_roster("A", "B", "C")),
        dict(request_seq=2, cycle_id=7, collection="distance", endpoint="distance", vehicle_id="A", body=dist_ok,
             start_time=100, end_time=200),
        dict(request_seq=3, cycle_id=7, collection="distance", endpoint="distance", vehicle_id="C", body="{broken",
             start_time=90, end_time=210),
        dict(request_seq=4, cycle_id=7, collection="distance", endpoint="distance", vehicle_id="B",
             body='{"status":"FAILURE"}', start_time=100, end_time=200),
        dict(request_seq=5, cycle_id=8, collection="distance", endpoint="roster", vehicle_id=None, body='{"status":"SUCCESS"}'),
        dict(request_seq=6, cycle_id=9, collection="distance", endpoint="roster", vehicle_id=None, http_status=500, body="x"),
    ]
    got = by_key(ig.distance_cycle_summary(response_rows(spark, rows)), "cycle_id")
    assert set(got) == {7, 8}
    c = got[7]
    assert (c["total_vehicles"], c["success_count"], c["failed_count"], c["failed_vehicles"]) == (3, 1, 2, ["C", "B"])
    assert (c["start_time"], c["end_time"]) == (90, 210)
    assert (got[8]["total_vehicles"], got[8]["failed_vehicles"], got[8]["start_time"]) == (0, [], None)


@pytest.mark.parametrize("hot", [[], ["V1"]])
def test_data_availability(spark, hot):
    start = 20 * DAY - 250_000
    calls = [  # time since the call before (s), body or status, kind
        (0, _can(5), None), (100, _can(5), "idle"), (100, _can(6), "fresh"), (100, None, "failed"), (100, _can(6), "idle"),
        (700, _can(7), "unpolled"), (600, "{}", "idle"), (50, _can(7), "idle"), (50, _can(7, temp=20), "fresh"), (601, None, "unpolled"),
        (10, _can(7), "fresh"),
    ]
    rows, want, at = [], {}, start
    for k, (s, body, kind) in enumerate(calls):
        at += 1000 * s
        rows.append(dict(request_seq=k, fetched_at_ms=at, body=body, http_status=200 if body else 503))
        day = want.setdefault(at // DAY, {"calls": 0, "fresh": 0, "idle": 0, "failed": 0, "unpolled": 0})
        day["calls"] += 1
        if kind:
            day[kind] += s
    rows += [rows[3], dict(request_seq=99, fetched_at_ms=start, vehicle_id=None, body="{}")]
    got = ig.data_availability(response_rows(spark, rows), hot=hot).collect()
    assert {(r.day - dt.date(1970, 1, 1)).days for r in got} == set(want) and len(want) == 2
    for r in got:
        day = want[(r.day - dt.date(1970, 1, 1)).days]
        assert r.calls == day["calls"]
        assert [round(3600 * h, 6) for h in (r.fresh_h, r.idle_h, r.failed_h, r.unpolled_h)] == [day[k] for k in ("fresh", "idle", "failed", "unpolled")]


def test_payload_fields(spark):
    bodies = ['{"a": {"b": [1, "x", {"c": null}, [true]]}, "a.b": [], "": {"k": NaN}}', '{"a": 1, "a": "last"}', '{"A": Infinity}', '[{"a": 1}]',
              '{"a": 1', None, '{"a": %s}' % ("9" * 5000), '{"a": "z"} x', '{"\\ud800": 1}']
    rows = [dict(request_seq=k, fetched_at_ms=100 - k, body=b, http_status=500) for k, b in enumerate(bodies)]
    got = {(r.path, r.json_type): (r.calls, r.first_seen_ms, r.last_seen_ms) for r in ig.payload_fields(response_rows(spark, [*rows, rows[0]])).collect()}
    once = (1, 100, 100)
    assert got == {
        ("a", "object"): once, ("a.b", "list"): once, ("a.b[]", "number"): once, ("a.b[]", "string"): once, ("a.b[]", "object"): once,
        ("a.b[]", "list"): once, ("a.b[].c", "null"): once, ("a.b[][]", "boolean"): once, ("", "object"): once, (".k", "null"): once,
        ("a", "string"): (1, 99, 99), ("a", "number"): (1, 94, 94), ("?", "number"): (1, 92, 92)}
