"""Runnable jobs: each takes a SparkSession and the folder holding the
stored tables and feeds, runs one business query and returns its result.
Jobs that write take their output folder from the session's shared
checkpoint folder (see ``stockwise.sources.store``)."""
