"""Batch job entry points.

A job is a function that takes ``(spark, input_dir)`` plus keyword options and returns a DataFrame. Jobs that
write also take ``output_dir``; if omitted, they do a trial run into a temporary directory. The ``sql`` directory
holds a DuckDB reference query for each job with an exact result, and the tests compare the jobs against them.
"""
