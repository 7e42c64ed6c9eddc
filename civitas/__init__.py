"""civitas: Spark jobs for web-server access logs and city population registers.

The library turns raw access-log lines into a typed request table and reports
on traffic; it loads, cleans and aggregates population-register tables; and it
stores results as CSV or partitioned Parquet.  Every job is a plain Spark
DataFrame plan, so Catalyst prunes columns, pushes filters and picks join
strategies, and the work scales out with the cluster.

Subpackages:

* ``civitas.sources``   - table, text and delimited readers; file sinks.
* ``civitas.functions`` - column expressions (trimming, integer and time parsing).
* ``civitas.operators`` - DataFrame -> DataFrame building blocks.
* ``civitas.plans``     - the named jobs, each a function of (spark, tables_dir).
* ``civitas.streaming`` - Structured Streaming versions of the log jobs.
"""

__version__ = "0.1.0"
