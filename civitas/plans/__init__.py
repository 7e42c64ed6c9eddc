"""The named jobs.  Each is a function of ``(spark, tables_dir)`` that reads
the input tables from ``tables_dir`` and returns its result as a DataFrame;
jobs that store tables write them under the session's shared folder."""
