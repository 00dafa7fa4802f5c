"""Builders for small hand-made telemetry, distance and response tables."""

from ampwise import schemas

BASE_MS = 1704067200000


def telemetry_rows(spark, rows):
    """rows: dicts with id, vehicle_id, t_s and any metrics; the rest is NULL."""
    out = []
    for r in rows:
        out.append((
            r["id"], BASE_MS + 1000 * r["t_s"], r["vehicle_id"],
            *[r.get(m) for m in schemas.METRICS], None,
        ))
    return spark.createDataFrame(out, schemas.TELEMETRY)


def distance_rows(spark, rows):
    out = [(r["id"], BASE_MS + 1000 * r["t_s"], r["vehicle_id"], r.get("distance_km"), None) for r in rows]
    return spark.createDataFrame(out, schemas.DISTANCE)


def response_rows(spark, rows):
    """rows: dicts with request_seq and any response columns."""
    cols = schemas.RESPONSE_COLUMNS
    defaults = {"cycle_id": 1, "collection": "telemetry", "endpoint": "can_latest", "vehicle_id": "V1",
                "fetched_at_ms": 9000, "http_status": 200}
    out = [tuple({**defaults, **r}.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(out, schemas.RESPONSES)


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}
