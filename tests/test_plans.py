"""Plan shape: one scan of the event log with pushed filters and pruned
columns, no Python in the funnel's hot path."""

import contextlib
import io

from eventlens.plans import funnel_jobs, retention_jobs


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scan_blocks(text: str) -> list[str]:
    blocks = text.split("\n\n")
    return [b for b in blocks if b.lstrip().startswith("(") and "Scan parquet" in b
            and "app_events" in b]


def test_funnel_scans_the_log_once_with_pushed_filters(spark, data_dir):
    text = formatted(funnel_jobs.funnel_session(spark, str(data_dir / "sf0.001")))
    scans = scan_blocks(text)
    assert len(scans) == 1
    scan = scans[0]
    pushed = [line for line in scan.splitlines() if line.startswith("PushedFilters")][0]
    assert "In(event_name" in pushed and "GreaterThanOrEqual(timestamp" in pushed
    assert "LessThan(timestamp" in pushed
    read = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
    assert "app_version" not in read and "params" not in read
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert text.count("Exchange") >= 1


def test_retention_prunes_columns(spark, data_dir):
    text = formatted(retention_jobs.retention_rows(spark, str(data_dir / "sf0.001")))
    scan = scan_blocks(text)[0]
    read = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
    assert read == "ReadSchema: struct<event_name:string,device_id:string,timestamp:timestamp>"


def test_funnel_over_the_store_prunes_date_folders(spark, data_dir, scratch):
    import os

    from eventlens.operators import events as ev
    from eventlens.operators import funnels as fn
    from eventlens.plans import defaults as d
    from eventlens.sources import tables
    from eventlens.sources.event_store import load_event_log, read_event_store

    folder = str(data_dir / "sf0.001")
    store = os.path.join(scratch, "store")
    load_event_log(tables.app_events(spark, folder), store, os.path.join(scratch, "q"))
    inst = ev.install_dates(tables.installs(spark, folder), d.MAIN_APP)
    over_store = fn.funnel_session(read_event_store(spark, store), inst, d.FUNNEL_STEPS,
                                   "2025-10-01", "2025-10-31")
    text = formatted(over_store)
    part = [line for line in text.splitlines() if line.startswith("PartitionFilters")]
    assert any("event_date" in line and ">=" in line for line in part)
    over_log = fn.funnel_session(tables.app_events(spark, folder), inst, d.FUNNEL_STEPS,
                                 "2025-10-01", "2025-10-31")
    as_text = lambda df: sorted(tuple(str(x) for x in r) for r in df.collect())
    assert as_text(over_store) == as_text(over_log)
