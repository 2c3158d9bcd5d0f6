"""Predefined queries over a landing directory.

Each query takes a SparkSession and the directory, followed by any query-specific parameters, and returns a
DataFrame. Queries that run a job use a scratch store in the cluster's shared directory and read their results back
from it, so they never modify the landing directory or an existing store. To persist the tables, call the job in
`tickerfold.jobs` directly.
"""
