"""Relations that must hold between the jobs' results on real tables."""

import pytest
from pyspark.sql import functions as F

from eventlens.plans import (activity_jobs, experiment_jobs, funnel_jobs, retention_jobs,
                             store_jobs)

STEPS = ["template_view", "editor_open", "export_tap", "purchase"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def test_funnel_report_laws(spark, folder):
    report = funnel_jobs.funnel_report_table(spark, folder).collect()
    for r in report:
        values = [r[s] for s in STEPS]
        assert values == sorted(values, reverse=True)
    sessions = funnel_jobs.funnel_session(spark, folder).count()
    assert sum(r.template_view for r in report) == sessions


def test_experiment_counts_stay_within_funnel_counts(spark, folder):
    report = {(r.date, r.new_old): r for r in funnel_jobs.funnel_report_table(spark, folder).collect()}
    exp = (experiment_jobs.experiment_counts(spark, folder)
           .groupBy("date", "new_old").agg(*[F.sum(s).alias(s) for s in STEPS]).collect())
    for r in exp:
        for s in STEPS:
            assert r[s] <= report[(r.date, r.new_old)][s]
    sessions = {(r.date, r.variant, r.new_old): r
                for r in experiment_jobs.experiment_counts(spark, folder).collect()}
    for r in experiment_jobs.experiment_device_counts(spark, folder).collect():
        for s in STEPS:
            assert r[s] <= sessions[(r.date, r.variant, r.new_old)][s]


def test_device_rows_never_exceed_session_rows(spark, folder):
    dev = dict(funnel_jobs.funnel_device(spark, folder).groupBy("date").count().collect())
    ses = dict(funnel_jobs.funnel_session(spark, folder).groupBy("date").count().collect())
    assert all(n <= ses[day] for day, n in dev.items())


def test_each_cohort_device_has_one_cohort_day_row(spark, folder):
    rows = retention_jobs.retention_rows(spark, folder)
    zero = rows.where(F.col("retain_date") == 0).groupBy("device_id").count()
    assert zero.where(F.col("count") != 1).count() == 0
    assert zero.count() == retention_jobs.new_cohort(spark, folder).count()


def test_first_installs_equal_registry_rows(spark, folder, tmp_path):
    firsts = activity_jobs.daily_installs(spark, folder).agg(F.sum("first_installs")).first()[0]
    registry = store_jobs.install_registry_merge(spark, folder, str(tmp_path)).count()
    assert firsts == registry


def test_step_times_are_ordered_within_their_day(spark, folder):
    times = funnel_jobs.funnel_step_times(spark, folder).collect()
    for r in times:
        present = [r[f"{s}_at"] for s in STEPS if r[f"{s}_at"] is not None]
        assert present == sorted(present)
        assert all(t.date() == r.date for t in present)
