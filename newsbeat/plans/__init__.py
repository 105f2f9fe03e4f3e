"""Predefined jobs that run on a folder of input tables.

Each job is a function of `(spark, folder)` that composes library components with their default
settings and returns the result. Any output a job writes goes to a new folder under
`spark.checkpoint.dir`. Jobs expressible in SQL have a DuckDB equivalent in `sql/<job>.sql`.
"""
