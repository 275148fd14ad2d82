"""Summary jobs with other events, ranges, grains and groups than their defaults."""

from events_builder import event, events_df, install, installs_df

from eventlens.plans import experiment_jobs, funnel_jobs, retention_jobs
from eventlens.sources.tables import table_path


def test_summaries_follow_their_parameters(spark, scratch):
    # Made-up log: "a" searches in the first and last week of a 20-week range and buys once.
    rows = [event("experiment_participate", "a", "s", "2024-01-01 08:00", experiment_id="e", variant="x"),
            event("search", "a", "s", "2024-01-01 09:00"), event("purchase", "a", "s", "2024-01-01 10:00"),
            event("search", "a", "t", "2024-05-19 09:00"), event("search", "b", "u", "2024-05-19 09:00")]
    events_df(spark, rows).write.parquet(table_path(scratch, "app_events"))
    installs_df(spark, [install("c", "app", "2024-01-01 00:00", 1)]).write.parquet(table_path(scratch, "installs"))
    span = {"start": "2024-01-01", "end": "2024-05-19"}

    weekly = retention_jobs.retention_weekly(spark, scratch, event="search", **span)
    assert weekly.columns == ["initial_week", *[f"week{n}" for n in range(20)]]
    assert {r.initial_week: (r.week0, r.week19) for r in weekly.collect()} == {"week0": (1, 1), "week19": (1, None)}

    steps = ("search", "purchase")
    counts = funnel_jobs.funnel_counts(spark, scratch, steps, ("platform",), "session", **span)
    assert [tuple(r) for r in counts.collect()] == [("ios", 3, 1)]
    counts = experiment_jobs.experiment_counts(spark, scratch, ("variant",), steps, experiment_id="e", grain="device", **span)
    assert [tuple(r) for r in counts.collect()] == [("x", 2, 1)]
