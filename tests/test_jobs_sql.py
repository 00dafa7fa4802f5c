"""Named jobs over the sf0.01 tables against their reference SQL."""

import pytest
from oracle import compare

from ampwise.operators import alerts as al
from ampwise.operators import battery as bt
from ampwise.operators import energy as en
from ampwise.operators import grid
from ampwise.operators import ingest as ig
from ampwise.operators import quality as qu
from ampwise.plans import jobs, renaming, retention

CASES = {
    "vehicle_spellings": qu.VEHICLE_SPELLINGS_SQL,
    "daily_energy_by_vehicle": en.DAILY_ENERGY_SQL,
    "hourly_fleet_energy": en.HOURLY_FLEET_ENERGY_SQL,
    "state_transitions": en.STATE_TRANSITIONS_SQL,
    "telemetry_gaps": en.TELEMETRY_GAPS_SQL,
    "charging_sessions": en.CHARGING_SESSIONS_SQL,
    "discharge_trips": en.DISCHARGE_TRIPS_SQL,
    "asof_distance_samples": en.ASOF_DISTANCE_SQL,
    "latest_vehicle_status": en.LATEST_VEHICLE_STATUS_SQL,
    "vehicle_health_snapshot": en.VEHICLE_HEALTH_SQL,
    "alerts_summary": al.ALERTS_SUMMARY_SQL,
    "alerts_by_type": al.ALERTS_BY_TYPE_SQL,
    "top_alert_vehicles": al.TOP_ALERT_VEHICLES_SQL,
    "alerts_daily_by_type": al.ALERTS_DAILY_SQL,
    "alert_episodes": al.ALERT_EPISODES_SQL,
    "sensor_offline_episodes": al.SENSOR_OFFLINE_EPISODES_SQL,
    "efficiency_same_window": en.EFFICIENCY_SAME_WINDOW_SQL,
    "distance_quality": qu.DISTANCE_QUALITY_SQL,
    "repeated_snapshots": qu.REPEATED_SNAPSHOTS_SQL,
    "late_arrival_report": qu.LATE_ARRIVAL_SQL,
    "report_preview": jobs.REPORT_PREVIEW_SQL,
    "latest_telemetry": jobs.LATEST_TELEMETRY_SQL,
    "row_counts": jobs.ROW_COUNTS_SQL,
    "fleet_daily_rollup": jobs.FLEET_DAILY_ROLLUP_SQL,
    "data_quality_profile": qu.DATA_QUALITY_PROFILE_SQL,
    "typed_telemetry_view": qu.TYPED_TELEMETRY_SQL,
    "cycle_timing": ig.CYCLE_TIMING_SQL,
    "landing_lag_report": ig.LANDING_LAG_SQL,
    "vehicle_coverage": ig.VEHICLE_COVERAGE_SQL,
    "incremental_energy_summary": en.ENERGY_SUMMARY_SQL,
    "idle_drain_by_day": en.IDLE_DRAIN_SQL,
    "temperature_by_state": en.TEMPERATURE_BY_STATE_SQL,
    "battery_capacity_estimate": bt.CAPACITY_SQL,
    "charge_power_curve": bt.CHARGE_POWER_SQL,
    "odometer_efficiency_daily": bt.ODOMETER_EFFICIENCY_SQL,
    "remaining_range": bt.REMAINING_RANGE_SQL,
    "internal_resistance": bt.INTERNAL_RESISTANCE_SQL,
    "telemetry_grid": grid.TELEMETRY_GRID_SQL,
    "telemetry_retention": retention.HOURLY_TOTALS_SQL,
    "merge_vehicle_spellings": renaming.MERGED_SPELLINGS_SQL,
    "alert_recurrence": al.ALERT_RECURRENCE_SQL,
    "alert_ledger": al.ALERT_LEDGER_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert compare(df, CASES[name], sf001) == []
