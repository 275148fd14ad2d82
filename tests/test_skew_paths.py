"""Join-heavy queries keep their results on the shuffle-join path that large
inputs take: broadcasts are disabled, partition coalescing is off, and the
skew-join thresholds are lowered so adaptive execution is free to split
partitions it finds skewed."""

import contextlib

import pytest

from eventlens.plans.catalog import QUERIES
from eventlens.plans.expected_sql import expected_sql
from sql_compare import compare, duck

SKEWED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextlib.contextmanager
def settings(spark, conf):
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["funnel_session", "funnel_device", "experiment_funnel",
                                  "exposure_gate", "install_retention", "daily_installs",
                                  "event_quality_report", "range_activity_counts",
                                  "events_by_country"])
def test_split_joins_keep_results(spark, data_dir, name):
    folder = str(data_dir / "odd")
    with settings(spark, SKEWED):
        diff = compare(QUERIES[name](spark, folder), duck(folder), expected_sql()[name])
    assert diff is None, diff
