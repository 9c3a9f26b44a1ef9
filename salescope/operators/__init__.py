"""DataFrame -> DataFrame operators used by the reports."""
