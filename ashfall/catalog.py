"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from ashfall.plans import comparisons, deliveries, fire_reports, io_reports, join_reports, model, pair_reports
from ashfall.plans import reading_reports, run, study

JOBS = {
    "exposure_pairs": study.exposure_pairs_job,
    "exposure_pairs_all_dates": study.exposure_pairs_all_dates_job,
    "distance_profile": study.distance_profile_job,
    "daily_peaks": study.daily_peaks_job,
    "ranked_pairs": study.ranked_pairs_job,
    "before_after": study.before_after_job,
    "size_correlations": study.size_correlations_job,
    "run_study": run.run_study_job,
    "resume_study": run.resume_study_job,
    "offset_profile": pair_reports.offset_profile_job,
    "distance_offset_profile": pair_reports.distance_offset_profile_job,
    "distance_profile_by_state": pair_reports.distance_profile_by_state_job,
    "pairs_by_start_date": pair_reports.pairs_by_start_date_job,
    "month_profile": pair_reports.month_profile_job,
    "pairs_by_site_month": pair_reports.pairs_by_site_month_job,
    "size_class_distance_profile": pair_reports.size_class_distance_profile_job,
    "county_exposure": pair_reports.county_exposure_job,
    "per_fire_exposure": pair_reports.per_fire_exposure_job,
    "per_fire_before_after": pair_reports.per_fire_before_after_job,
    "size_class_change": pair_reports.size_class_change_job,
    "cause_change": pair_reports.cause_change_job,
    "top_fires_by_no2_change": pair_reports.top_fires_by_no2_change_job,
    "readings_shared_by_fires": pair_reports.readings_shared_by_fires_job,
    "nearest_reading_per_fire": pair_reports.nearest_reading_per_fire_job,
    "fires_without_readings": pair_reports.fires_without_readings_job,
    "daily_peaks_per_fire": pair_reports.daily_peaks_per_fire_job,
    "size_correlations_per_fire": pair_reports.size_correlations_per_fire_job,
    "size_correlations_by_state": pair_reports.size_correlations_by_state_job,
    "size_change_regression": pair_reports.size_change_regression_job,
    "approx_no2_quantiles": pair_reports.approx_no2_quantiles_job,
    "approx_distinct_sites_per_fire": pair_reports.approx_distinct_sites_per_fire_job,
    "pollution_episodes": comparisons.pollution_episodes_job,
    "placebo_study": comparisons.placebo_study_job,
    "near_far_change": comparisons.near_far_change_job,
    "restated_findings": comparisons.restated_findings_job,
    "fire_complex_exposure": comparisons.fire_complex_exposure_job,
    "clean_fires": fire_reports.clean_fires_job,
    "fire_quarantine": fire_reports.fire_quarantine_job,
    "monthly_fire_counts": fire_reports.monthly_fire_counts_job,
    "fire_duration_by_class": fire_reports.fire_duration_by_class_job,
    "duplicate_fire_reports": fire_reports.duplicate_fire_reports_job,
    "fire_complexes": fire_reports.fire_complexes_job,
    "clean_readings": reading_reports.clean_readings_job,
    "reading_quarantine": reading_reports.reading_quarantine_job,
    "dedup_readings": reading_reports.dedup_readings_job,
    "duplicate_reading_report": reading_reports.duplicate_reading_report_job,
    "state_daily_aqi": reading_reports.state_daily_aqi_job,
    "site_daily_peaks": reading_reports.site_daily_peaks_job,
    "site_rolling_mean": reading_reports.site_rolling_mean_job,
    "site_day_over_day": reading_reports.site_day_over_day_job,
    "site_coverage": reading_reports.site_coverage_job,
    "peak_site_per_day": reading_reports.peak_site_per_day_job,
    "late_readings_report": reading_reports.late_readings_report_job,
    "sites_near_fires": join_reports.sites_near_fires_job,
    "same_state_join_count": join_reports.same_state_join_count_job,
    "date_band_pairs": join_reports.date_band_pairs_job,
    "distance_band_counts": join_reports.distance_band_counts_job,
    "cross_state_near_pairs": join_reports.cross_state_near_pairs_job,
    "approx_pair_count": join_reports.approx_pair_count_job,
    "upsert_readings": deliveries.upsert_readings_job,
    "upsert_fires": deliveries.upsert_fires_job,
    "refresh_pairs": deliveries.refresh_pairs_job,
    "append_reading_delivery": deliveries.append_reading_delivery_job,
    "restatement_changes": deliveries.restatement_changes_job,
    "csv_roundtrip_fires": io_reports.csv_roundtrip_fires_job,
    "csv_roundtrip_readings": io_reports.csv_roundtrip_readings_job,
    "input_schema_check": io_reports.input_schema_check_job,
    "load_pair_table": io_reports.load_pair_table_job,
    "post_fire_aqi_model": model.post_fire_aqi_model_job,
}
