"""ledgerloom: turn landed payroll extract rows into an audited star-schema warehouse on Spark.

The package is organised by the kind of work each module does:

* ``functions``  - Column -> Column cleaning and formatting rules (money, dates, text, labels).
* ``sources``    - readers for landed extracts (parquet, CSV), warehouse tables and JDBC.
* ``operators``  - DataFrame -> DataFrame steps: staging, cleaning, profiling, dimensions,
  fact loading, integrity audits and reports.
* ``plans``      - multi-step jobs that write tables: full rebuild, incremental load,
  snapshot publishing and layout.
* ``streaming``  - Structured Streaming versions of ingest, first-arrival dedup, cleaning and
  running yearly totals.
* ``jobs``       - one entry point per named query, each taking ``(spark, folder)`` where the
  folder holds the input tables as parquet.
"""

__version__ = "0.1.0"
