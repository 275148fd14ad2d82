"""Every named job of the library, by name.

Each entry takes ``(spark, tables_dir)`` and returns a DataFrame; keyword
arguments of the function override its default parameters.
"""

from __future__ import annotations

from eventlens.plans import (activity_jobs, date_jobs, driver_jobs, experiment_jobs, funnel_jobs,
                             growth_jobs, retention_jobs, saved_jobs, store_jobs, study_jobs)
from eventlens.streaming import install_activation, live_sessions
from eventlens.streaming import jobs as stream_jobs

QUERIES = {
    "event_log_load": store_jobs.event_log_load,
    "event_stream_load": stream_jobs.event_stream_load,
    "install_registry_merge": store_jobs.install_registry_merge,
    "funnel_report": funnel_jobs.funnel_report,
    "experiment_report": experiment_jobs.experiment_report,
    "retention_weekly_report": retention_jobs.retention_weekly_report,
    "retention_days_export": retention_jobs.retention_days_export,
    "funnel_daily_refresh": store_jobs.funnel_daily_refresh,
    "first_seen_merge": store_jobs.first_seen_merge,
    "trailing_week_funnel": funnel_jobs.trailing_week_funnel,
    "event_scan": funnel_jobs.event_scan,
    "event_filter": funnel_jobs.event_filter,
    "event_normalize": funnel_jobs.event_normalize,
    "install_dates": funnel_jobs.install_dates,
    "new_old_label": funnel_jobs.new_old_label,
    "event_quality_report": activity_jobs.event_quality_report,
    "daily_event_counts": activity_jobs.daily_event_counts,
    "late_arrival_report": activity_jobs.late_arrival_report,
    "top_devices_by_events": activity_jobs.top_devices_by_events,
    "events_by_country": activity_jobs.events_by_country,
    "funnel_session": funnel_jobs.funnel_session,
    "funnel_step_times": funnel_jobs.funnel_step_times,
    "funnel_device": funnel_jobs.funnel_device,
    "funnel_single_step": funnel_jobs.funnel_single_step,
    "funnel_counts": funnel_jobs.funnel_counts,
    "funnel_rates": funnel_jobs.funnel_rates,
    "funnel_dropoff": funnel_jobs.funnel_dropoff,
    "funnel_counts_by_segment": funnel_jobs.funnel_counts_by_segment,
    "funnel_rollup": funnel_jobs.funnel_rollup,
    "funnel_time_to_convert": funnel_jobs.funnel_time_to_convert,
    "funnel_filtered_counts": funnel_jobs.funnel_filtered_counts,
    "exposure_from_events": experiment_jobs.exposure_from_events,
    "exposure_from_tags": experiment_jobs.exposure_from_tags,
    "membership_from_events": experiment_jobs.membership_from_events,
    "membership_from_tags": experiment_jobs.membership_from_tags,
    "exposure_gate": experiment_jobs.exposure_gate,
    "experiment_funnel": experiment_jobs.experiment_funnel,
    "experiment_counts": experiment_jobs.experiment_counts,
    "experiment_rates": experiment_jobs.experiment_rates,
    "experiment_crossovers": experiment_jobs.experiment_crossovers,
    "experiment_sample_ratio": experiment_jobs.experiment_sample_ratio,
    "experiment_significance": experiment_jobs.experiment_significance,
    "experiment_tag_funnel": experiment_jobs.experiment_tag_funnel,
    "experiment_membership_funnel": experiment_jobs.experiment_membership_funnel,
    "activity_days": retention_jobs.activity_days,
    "first_seen": retention_jobs.first_seen,
    "new_cohort": retention_jobs.new_cohort,
    "retention_rows": retention_jobs.retention_rows,
    "retained_days": retention_jobs.retained_days,
    "retention_weekly_counts": retention_jobs.retention_weekly_counts,
    "retention_weekly": retention_jobs.retention_weekly,
    "retention_curve": retention_jobs.retention_curve,
    "retention_daily": retention_jobs.retention_daily,
    "daily_active_devices": activity_jobs.daily_active_devices,
    "install_retention": retention_jobs.install_retention,
    "trailing_window": date_jobs.trailing_window,
    "date_range_spans": date_jobs.date_range_spans,
    "range_validation": date_jobs.range_validation_job,
    "date_spine": date_jobs.date_spine,
    "device_activity_calendar": date_jobs.device_activity_calendar,
    "range_activity_counts": date_jobs.range_activity_counts,
    "session_rebuild": activity_jobs.session_rebuild,
    "stream_hourly_event_counts": stream_jobs.stream_hourly_event_counts,
    "stream_session_funnel": stream_jobs.stream_session_funnel,
    "stream_first_exposures": stream_jobs.stream_first_exposures,
    "stream_daily_active_devices": stream_jobs.stream_daily_active_devices,
    "stream_late_event_alerts": stream_jobs.stream_late_event_alerts,
    "stream_first_seen": stream_jobs.stream_first_seen,
    "approx_daily_active_devices": activity_jobs.approx_daily_active_devices,
    "approx_funnel_devices": funnel_jobs.approx_funnel_devices,
    "time_to_convert_quantiles": funnel_jobs.time_to_convert_quantiles,
    "sampled_funnel_counts": funnel_jobs.sampled_funnel_counts,
    "experiment_bootstrap_intervals": experiment_jobs.experiment_bootstrap_intervals,
    "experiment_device_counts": experiment_jobs.experiment_device_counts,
    "daily_installs": activity_jobs.daily_installs,
    "funnel_by_app_version": funnel_jobs.funnel_by_app_version,
    "weekly_growth_accounting": growth_jobs.weekly_growth_accounting,
    "purchase_revenue_by_variant": growth_jobs.purchase_revenue_by_variant,
    "experiment_retention": growth_jobs.experiment_retention,
    "install_cohort_revenue": growth_jobs.install_cohort_revenue,
    "rolling_active_devices": activity_jobs.rolling_active_devices,
    "session_paths": activity_jobs.session_paths,
    "saved_funnels_report": saved_jobs.saved_funnels_report,
    "saved_retention_report": saved_jobs.saved_retention_report,
    "experiment_scorecard": saved_jobs.experiment_scorecard,
    "device_return_scores": growth_jobs.device_return_scores,
    "funnel_within_limit": study_jobs.funnel_within_limit,
    "frequent_event_paths": study_jobs.frequent_event_paths,
    "return_survival": study_jobs.return_survival,
    "experiment_adjusted_effect": study_jobs.experiment_adjusted_effect,
    "experiment_daily_monitor": study_jobs.experiment_daily_monitor,
    "events_in_ranges": study_jobs.events_in_ranges,
    "reach_by_segment": study_jobs.reach_by_segment,
    "event_volume_alerts": driver_jobs.event_volume_alerts,
    "retention_drivers": driver_jobs.retention_drivers,
    "purchase_attribution": driver_jobs.purchase_attribution,
    "stream_install_activation": install_activation.stream_install_activation,
    "stream_live_sessions": live_sessions.stream_live_sessions,
}
