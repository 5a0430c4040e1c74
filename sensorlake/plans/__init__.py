"""Ready-to-run jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

Modules group the jobs by the table they start from. Where SQL can state a
job's result, an expected-result SQL constant sits beside it (written for DuckDB
over the same tables registered as views under their names); tests compare
the two.
"""
