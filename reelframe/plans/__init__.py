"""The jobs.  Each module groups jobs by subject; each job is a function of
DataFrames, and each has a companion ``run_<job>(spark, tables_dir)`` that
reads the parquet tables from a folder and applies it with its default
parameters."""
