"""Batch jobs, grouped by topic.

Each job is a function that takes ``(spark, data_dir)``, reads the tables in that directory and
returns its result. Jobs that write files also accept an ``output_dir``, which defaults to a new
directory on the cluster's shared storage. Each job has a companion function that implements its
transformation on DataFrames.
"""
