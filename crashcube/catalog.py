"""Every job of the warehouse by name, each a function of (spark, input folder) -> DataFrame."""

from __future__ import annotations

from crashcube.plans import (
    audits, congestion, exposure, factors, forecast, hotspots, loads, places, recovery, reports, rollup, severity,
    steps,
)

JOBS = {
    # Loads and the rebuild.
    "load_time_dimension": loads.load_time_dimension,
    "load_location_dimension": loads.load_location_dimension,
    "load_surrounding_dimension": loads.load_surrounding_dimension,
    "load_temperature_dimension": loads.load_temperature_dimension,
    "load_visibility_dimension": loads.load_visibility_dimension,
    "load_weather_condition_dimension": loads.load_weather_condition_dimension,
    "load_accident_fact": loads.load_accident_fact,
    "rebuild_warehouse": loads.rebuild_warehouse,
    "required_column_check": loads.required_column_check,
    # Steps of the build.
    "stage_accident_reports": steps.stage_accident_reports,
    "read_geography": steps.read_geography,
    "parse_weather_log": steps.parse_weather_log,
    "weather_condition_lines": steps.weather_condition_lines,
    "weather_line_quarantine": steps.weather_line_quarantine,
    "observation_bands": steps.observation_bands,
    "weather_previous_next": steps.weather_previous_next,
    "ordered_weather_series": steps.ordered_weather_series,
    "observation_gaps": steps.observation_gaps,
    "duplicate_observations": steps.duplicate_observations,
    "nearest_weather_per_accident": steps.nearest_weather_per_accident,
    "accident_weather_bands": steps.accident_weather_bands,
    "accident_surrounding_key": steps.accident_surrounding_key,
    "regional_zip_match": steps.regional_zip_match,
    "accident_location_lookup": steps.accident_location_lookup,
    "accident_date_bounds": steps.accident_date_bounds,
    "accident_days": steps.accident_days,
    # Reports over the fact.
    "accidents_by_temperature_band": reports.accidents_by_temperature_band,
    "accidents_exact_by_temperature_band": reports.accidents_exact_by_temperature_band,
    "accidents_by_visibility_band": reports.accidents_by_visibility_band,
    "accidents_by_weather_condition": reports.accidents_by_weather_condition,
    "accidents_by_state": reports.accidents_by_state,
    "accidents_by_day": reports.accidents_by_day,
    "accidents_exact_by_day": reports.accidents_exact_by_day,
    "accidents_by_month": reports.accidents_by_month,
    "accidents_by_weekday": reports.accidents_by_weekday,
    "accidents_by_surrounding": reports.accidents_by_surrounding,
    "accidents_by_severity": reports.accidents_by_severity,
    "accidents_by_airport": reports.accidents_by_airport,
    "accidents_by_condition_and_severity": reports.accidents_by_condition_and_severity,
    "accidents_by_temperature_and_visibility": reports.accidents_by_temperature_and_visibility,
    "accidents_by_state_and_month": reports.accidents_by_state_and_month,
    "accidents_by_city": reports.accidents_by_city,
    "total_accidents": reports.total_accidents,
    "total_accidents_exact": reports.total_accidents_exact,
    "top_streets_by_accidents": reports.top_streets_by_accidents,
    "accident_day_sketches": reports.accident_day_sketches,
    "condition_member_usage": reports.condition_member_usage,
    "accidents_by_region_and_severity": reports.accidents_by_region_and_severity,
    "stored_warehouse_rollup": rollup.stored_warehouse_rollup,
    "accident_hotspots": hotspots.accident_hotspots,
    "merge_location_variants": places.merge_location_variants,
    "predict_accident_severity": severity.predict_accident_severity,
    # Accidents and the weather that prevailed.
    "accident_rate_by_condition": exposure.accident_rate_by_condition,
    "stale_observation_matches": exposure.stale_observation_matches,
    "condition_by_hour": exposure.condition_by_hour,
    "recover_unlocated_accidents": recovery.recover_unlocated_accidents,
    "forecast_hourly_accidents": forecast.forecast_hourly_accidents,
    "severity_factors": factors.severity_factors,
    # Accidents that affect traffic at the same time.
    "secondary_accidents": congestion.secondary_accidents,
    "peak_simultaneous_accidents": congestion.peak_simultaneous_accidents,
    # Audits.
    "accidents_without_weather": audits.accidents_without_weather,
    "fact_exclusions": audits.fact_exclusions,
    "location_fanout": audits.location_fanout,
    "zipcode_region_conflicts": audits.zipcode_region_conflicts,
    "unknown_zipcodes": audits.unknown_zipcodes,
    "region_mismatched_accidents": audits.region_mismatched_accidents,
    "station_coverage_by_day": audits.station_coverage_by_day,
    "weather_match_distance": audits.weather_match_distance,
    "geography_duplicates": audits.geography_duplicates,
    "repeated_report_ids": audits.repeated_report_ids,
    "multi_day_accidents": audits.multi_day_accidents,
    "weather_condition_variants": audits.weather_condition_variants,
}
