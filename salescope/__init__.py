"""salescope: month-to-date and one-day sales scorecards for a shop network, on Spark.

Every operator is a lazy DataFrame -> DataFrame (or Column -> Column) function, so
that a report is one Catalyst plan that the caller's action executes.  The
subpackages are:

- ``sources``: declared table schemas, readers and ingest jobs (parquet, CSV,
  GeoJSON, XLSX workbooks).
- ``functions``: Column expressions (lenient parsing, percentages, labels, bands).
- ``operators``: DataFrame transformations (periods, scorecards, matching,
  year-on-year pairing, funnel, rankings, quality checks).
- ``plans``: the reports and batch jobs, each a function of (spark, root) that
  reads the tables under ``root`` and returns a DataFrame.
- ``streaming``: incremental current-state tables and scorecards fed by
  arriving extract files.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
