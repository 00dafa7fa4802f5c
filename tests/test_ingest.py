import pytest

from ampwise.operators import ingest as ig
from helpers import by_key, response_rows

# Made-up API bodies covering each shape the parser must handle.
CAN_CASES = [
    (1, 200, '{"data":{"soc":{"value":80,"timestamp":1000},"battery_voltage":{"value":50,"timestamp":2000}}}', True, 1000, 80.0),
    (2, 200, '{"data":{"soc":{"value":0,"timestamp":0},"battery_voltage":{"value":50,"timestamp":2000}}}', True, 2000, 0.0),
    (3, 200, '{"data":{"soc":80,"current":{"value":3,"timestamp":3000}}}', True, 9000, None),
    (4, 200, '{"data":{"soc":{"value":"7.5","timestamp":1000}}}', True, 1000, 7.5),
    (5, 200, '{"data":{"soc":{"value":null,"timestamp":1000}}}', True, 1000, None),
    (6, 200, '{"status":"SUCCESS"}', True, 9000, None),
    (7, 200, '{"data":null}', False, None, None),
    (8, 200, '{"data":[]}', False, None, None),
    (9, 200, '{"status":"FAILURE","msg":"m","err":"e"}', False, None, None),
    (10, 500, '{"data":{}}', False, None, None),
    (11, 200, '{broken', False, None, None),
    (12, 200, '{"data":{"soc":{"value":1,"timestamp":5},"soc":{"value":2,"timestamp":6}}}', True, 6, 2.0),
    (13, 200, '{"data":{"soc":{"value":NaN,"timestamp":5},"soh":{"value":90,"timestamp":5}}}', True, 5, None),
    (14, 200, '{"data":{"soc":{"value":true,"timestamp":5}}}', True, 5, None),
    (15, 200, '{"status":"FAILURE","status":"SUCCESS","data":{}}', True, 9000, None),
]


def test_can_flattening_and_validation(spark):
    rows = [dict(request_seq=i, http_status=s, body=b) for i, s, b, *_ in CAN_CASES]
    rows += [dict(request_seq=16, http_status=None, body=None, error="timeout"),
             dict(request_seq=17, body='{"data":{}}', vehicle_id=None),
             dict(request_seq=1, http_status=200, body=CAN_CASES[0][2])]  # a line landed twice
    r = response_rows(spark, rows)
    good = by_key(ig.telemetry_from_responses(r), "id")
    want_ok = {i for i, _, _, ok, *_ in CAN_CASES if ok}
    assert set(good) == want_ok
    for i, _, _, ok, ts, soc in CAN_CASES:
        if ok:
            assert good[i]["timestamp_ms"] == ts, i
            assert good[i]["soc"] == soc, i
    assert good[13]["soh"] == 90.0
    rej = by_key(ig.response_rejects(r), "request_seq")
    assert rej[16]["failure_reason"] == "transport"
    assert rej[10]["failure_reason"] == "http_error"
    assert rej[11]["failure_reason"] == "unreadable"
    assert rej[9]["failure_reason"] == "reported_failure"
    assert rej[7]["failure_reason"] == "bad_data"
    assert rej[17]["failure_reason"] == "missing_vehicle"


DISTANCE_CASES = [
    (1, '{"data":{"distance":1,"distancetravelled":2,"value":3}}', 1.0),
    (2, '{"data":{"distancetravelled":2,"value":3}}', 2.0),
    (3, '{"data":{"value":3}}', 3.0),
    (4, '{"data":{"distance":null,"value":3}}', None),
    (5, '{"data":{"distance":0,"value":3}}', 0.0),
    (6, '{"data":42}', None),
    (7, '{"data":null}', None),
    (8, '{"data":{"distance":"12.5"}}', 12.5),
]


def test_distance_first_present_key(spark):
    rows = [dict(request_seq=i, endpoint="distance", collection="distance", body=b,
                 start_time=0, end_time=86_400_000) for i, b, _ in DISTANCE_CASES]
    got = by_key(ig.distance_from_responses(response_rows(spark, rows)), "id")
    assert {i: got[i]["distance_km"] for i in got} == {i: v for i, _, v in DISTANCE_CASES}
    assert {r["timestamp_ms"] for r in got.values()} == {86_400_000}


def test_cycle_summary(spark):
    roster = '{"status":"SUCCESS","data":[{"vehicleno":"V1"},{"vehicleno":"V2"},{"vehicleno":"V1"}]}'
    ok = '{"data":{"soc":{"value":50,"timestamp":1000}}}'
    rows = [
        dict(request_seq=1, endpoint="roster", vehicle_id=None, body=roster),
        dict(request_seq=3, vehicle_id="V2", body='{"status":"FAILURE"}'),
        dict(request_seq=2, vehicle_id="V1", body=ok),
        dict(request_seq=4, vehicle_id="V1", body="{broken"),
        dict(request_seq=5, cycle_id=2, endpoint="roster", vehicle_id=None, body='{"status":"SUCCESS"}'),
        dict(request_seq=6, cycle_id=3, endpoint="roster", vehicle_id=None, http_status=503, body="busy"),
    ]
    s = by_key(ig.telemetry_cycle_summary(response_rows(spark, rows)), "cycle_id")
    assert set(s) == {1, 2}
    assert (s[1]["total_vehicles"], s[1]["success_count"], s[1]["failed_count"]) == (3, 1, 2)
    assert s[1]["failed_vehicles"] == ["V2", "V1"]
    assert (s[2]["total_vehicles"], s[2]["failed_vehicles"]) == (0, [])
    entries = sorted((r.request_seq, r.position, r.vehicle_id) for r in ig.roster_entries(response_rows(spark, rows)).collect())
    assert entries == [(1, 1, "V1"), (1, 2, "V2"), (1, 3, "V1")]


@pytest.mark.parametrize("failed,expected", [([True, True, False, True], [(1, 2, False), (4, 1, True)])])
def test_failure_streaks(spark, failed, expected):
    ok = '{"data":{"soc":{"value":50,"timestamp":1000}}}'
    rows = [dict(request_seq=i + 1, fetched_at_ms=1000 * i, body="{broken" if f else ok) for i, f in enumerate(failed)]
    got = sorted((r.first_seq, r.calls, r.ongoing) for r in ig.vehicle_failure_streaks(response_rows(spark, rows), hot=[]).collect())
    assert got == expected


def test_landed_json_lines_read_with_the_landing_schema(spark, tmp_path):
    import json

    from ampwise.sources.tables import landed_responses

    # Made-up landed lines in the JSON-lines form the collector writes.
    lines = [dict(request_seq=1, cycle_id=1, collection="telemetry", endpoint="can_latest", vehicle_id="V1",
                  fetched_at_ms=1000, http_status=200, body='{"data":{"soc":{"value":5,"timestamp":900}}}',
                  landed_at="2024-01-01T00:00:01Z", unknown_field="ignored"),
             dict(request_seq=2, cycle_id=1, collection="telemetry", endpoint="can_latest", vehicle_id="V1",
                  fetched_at_ms=2000, http_status=None, error="timeout", landed_at="2024-01-01T00:00:02Z")]
    path = tmp_path / "landing"
    path.mkdir()
    (path / "part-0.json").write_text("\n".join(json.dumps(x) for x in lines) + "\n")
    calls = landed_responses(spark, str(path), fmt="json")
    assert "unknown_field" not in calls.columns
    good = by_key(ig.telemetry_from_responses(calls), "id")
    assert (good[1]["soc"], good[1]["timestamp_ms"]) == (5.0, 900)
    assert by_key(ig.response_rejects(calls), "request_seq")[2]["failure_reason"] == "transport"
