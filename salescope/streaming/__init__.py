"""Incremental jobs fed by extract files as they arrive."""
