"""The warehouse's jobs: loads, validations and reports, one function each.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds the eight source
tables as ``<name>.parquet``, plus optional parameters, and returns a lazy
DataFrame.  Jobs that keep tables (loads, refreshes) write under the session's
shared checkpoint folder unless given an explicit warehouse folder.
"""
