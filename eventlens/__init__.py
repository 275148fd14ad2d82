"""eventlens: product analytics over large app event logs, written for Spark.

Ordered conversion funnels per session or device, A/B experiment splits,
cohort retention tables, date-range tools, log-health reports and the
batch and streaming jobs that keep the event store and its derived tables
current.  Every operator is a DataFrame-to-DataFrame function built from
Spark's own expressions, so Catalyst prunes columns, pushes filters into
the Parquet scan and picks join strategies at run time.

Modules:

* ``sources``    declared schemas, table readers, the clean event store
* ``functions``  column expressions: UTC dates, step conditions, strict date
                 parsing, statistical tails
* ``operators``  events, funnels, experiments, retention, dates, activity
* ``plans``      named jobs with their default parameters, reading a folder
                 of tables and returning (or writing) result tables
* ``streaming``  Structured Streaming versions of the store load and of the
                 continuously maintained aggregates
"""

__version__ = "0.1.0"
