"""Reports and batch jobs: functions of (spark, root) returning a DataFrame."""
