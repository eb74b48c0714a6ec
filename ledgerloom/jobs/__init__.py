"""One entry point per named query.

Each job takes ``(spark, folder)``: ``folder`` holds the input tables as
``<folder>/<table>.parquet`` (``payroll_raw`` for landed extract rows, and the six tables of
an existing warehouse). Jobs that write tables do so in a fresh folder under the session's
shared checkpoint location and never modify the input folder.
"""
