"""Saved analyses against the single jobs they stand for, and usage reports by hand."""

from datetime import date

import pytest
from events_builder import event, events_df

from eventlens.functions.steps import Step, as_steps
from eventlens.operators import usage
from eventlens.plans import defaults as d
from eventlens.plans import experiment_jobs, funnel_jobs, retention_jobs, saved_jobs
from eventlens.plans.saved_jobs import SavedExperiment, SavedFunnel, SavedRetention
from eventlens.sources.event_store import valid_rows


def test_saved_funnels_equal_the_single_job(spark, data_dir):
    folder = str(data_dir / "odd")
    saved = [SavedFunnel("whole", d.FUNNEL_STEPS, d.FUNNEL_START, d.FUNNEL_END),
             SavedFunnel("split", d.FUNNEL_STEPS, d.FUNNEL_START, d.FUNNEL_END, "device", ("date", "platform")),
             SavedFunnel("none", ("no such event",), d.FUNNEL_START, d.FUNNEL_END)]
    got = saved_jobs.saved_funnels_report(spark, folder, saved).collect()
    whole = funnel_jobs.funnel_counts(spark, folder, by=(), grain="session").first()
    assert [r.units for r in sorted((r for r in got if r.funnel == "whole"), key=lambda r: r.step)] == list(whole)
    assert all(r.date is None and r.platform is None for r in got if r.funnel == "whole")
    split = {(r.date, r.platform, r.step_name): r.units for r in got if r.funnel == "split"}
    counts = funnel_jobs.funnel_counts(spark, folder).collect()
    assert split == {(r.date, r.platform, s): r[s] for r in counts for s in d.FUNNEL_STEPS}
    assert all(r.rate == 1.0 for r in got if r.step == 1) and not any(r.funnel == "none" for r in got)


def test_saved_retention_equals_the_weekly_job(spark, data_dir):
    folder = str(data_dir / "odd")
    saved = [SavedRetention("opens", d.RETENTION_EVENT, d.RETENTION_START, d.RETENTION_END, "week")]
    got = {((r.cohort - date(2026, 3, 1)).days // 7, r.offset): r.retained_count
           for r in saved_jobs.saved_retention_report(spark, folder, saved).collect()}
    weekly = retention_jobs.retention_weekly_counts(spark, folder).collect()
    assert got and got == {(int(r.initial_week[4:]), int(r.retain_week[4:])): r.retained_count for r in weekly}


def test_scorecard_rates_equal_the_single_job(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    got = saved_jobs.experiment_scorecard(spark, folder, saved_jobs.EXPERIMENTS[:1]).collect()
    rates = {r.variant: r for r in experiment_jobs.experiment_rates(spark, folder).collect()}
    assert {(r.variant, r.step_name): r.rate for r in got} == {(v, s): r[s] for v, r in rates.items() for s in d.FUNNEL_STEPS}
    assert all(r.control_rate == rates["control"][r.step_name] for r in got)


@pytest.mark.parametrize("wrong", [
    SavedFunnel("f", (), "2025-10-01", "2025-10-02"), SavedFunnel("f", ("a", "a"), "2025-10-01", "2025-10-02"),
    SavedFunnel("f", ("a",), "2025-10-03", "2025-10-02"), SavedFunnel("f", ("a",), "2025-10-01", "2025-10-02", "week"),
    SavedFunnel("f", ("a",), "2025-10-01", "2025-10-02", by=("country",)), SavedRetention("r", "a", "2025-1-01", "2025-10-02"),
    SavedRetention("r", "a", "2025-10-01", "2025-10-02", "month"), SavedExperiment("", ("a",), "2025-10-01", "2025-10-02")])
def test_wrong_records_are_rejected(wrong):
    with pytest.raises(ValueError):
        saved_jobs._checked([wrong])


def test_steps_are_a_list_not_a_text():
    with pytest.raises(TypeError):
        as_steps("purchase")
    assert as_steps([Step("purchase")])[0].column == "purchase"


def test_active_devices_over_gaps(spark):
    # Made-up events: "a" on day 1 and 3, "b" on day 1, then nobody until day 31.
    rows = [event("search", "a", "s", "2025-10-01 10:00"), event("search", "b", "s", "2025-10-01 23:59"),
            event("share", "a", "s", "2025-10-01 11:00"), event("search", "a", "s", "2025-10-03 00:00"),
            event("search", "c", "s", "2025-10-31 09:00")]
    got = {r.day.day: tuple(r)[1:4] for r in usage.rolling_active_devices(valid_rows(events_df(spark, rows))).collect()}
    assert sorted(got) == list(range(1, 32))
    assert (got[1], got[2], got[3], got[7], got[8]) == ((2, 2, 2), (0, 2, 2), (1, 2, 2), (0, 2, 2), (0, 1, 2))
    assert (got[9], got[10], got[28], got[29], got[30], got[31]) == (
        (0, 1, 2), (0, 0, 2), (0, 0, 2), (0, 0, 1), (0, 0, 1), (1, 1, 1))


def test_paths_of_a_session(spark):
    # Made-up session: search, search, share; a repeated delivery and an event without a session do not count.
    rows = [event("search", "a", "s", "2025-10-01 10:00", event_id=1), event("search", "a", "s", "2025-10-01 10:00", event_id=2),
            event("share", "a", "s", "2025-10-01 10:01", event_id=3), event("share", "a", "s", "2025-10-01 10:01", event_id=3),
            event("share", "a", None, "2025-10-01 10:02", event_id=4)]
    got = {tuple(r) for r in usage.session_paths(valid_rows(events_df(spark, rows))).collect()}
    assert got == {(None, "search", 1, 1, 1.0), ("search", "search", 1, 1, 0.5), ("search", "share", 1, 1, 0.5),
                   ("share", None, 1, 1, 1.0)}
