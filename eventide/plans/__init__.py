"""End-to-end jobs, one module per domain.

Each job has a DataFrame-level function (inputs in, result out) and a
``*_job(spark, tables_dir)`` wrapper that reads the landed tables from a
folder of ``<name>.parquet`` files and calls it.
"""
