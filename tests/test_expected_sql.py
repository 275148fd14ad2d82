"""Every query with SQL stating its result returns the same rows as that SQL
run by DuckDB over the same tables: the small scale and the table copy full of
nulls, repeated rows and repeated keys."""

import pytest

from eventlens.plans.catalog import QUERIES
from eventlens.plans.expected_sql import expected_sql
from sql_compare import compare, duck

SQL = expected_sql()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_expected_sql(spark, data_dir, folder, name):
    tables = str(data_dir / folder)
    diff = compare(QUERIES[name](spark, tables), duck(tables), SQL[name])
    assert diff is None, diff


def test_spans_fail_on_the_dirty_ranges(spark, data_dir):
    with pytest.raises(Exception):
        QUERIES["date_range_spans"](spark, str(data_dir / "odd")).collect()


@pytest.mark.parametrize("grain", ["funnel_session", "funnel_device"])
def test_join_strategy_matches_expected_sql(spark, data_dir, grain):
    from eventlens.operators import events as ev
    from eventlens.operators import funnels as fn
    from eventlens.plans import defaults as d
    from eventlens.sources import tables

    folder = str(data_dir / "odd")
    inst = ev.install_dates(tables.installs(spark, folder), d.MAIN_APP)
    build = fn.funnel_session if grain == "funnel_session" else fn.funnel_device
    rows = build(tables.app_events(spark, folder), inst, d.FUNNEL_STEPS, d.FUNNEL_START,
                 d.FUNNEL_END, strategy="join")
    diff = compare(rows, duck(folder), SQL[grain])
    assert diff is None, diff
