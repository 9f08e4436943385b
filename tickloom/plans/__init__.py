"""Analyses and batch jobs, with one package per domain.

In each package, `queries` binds the jobs to the input tables as functions of `(spark, data_dir)`,
`steps` does the same for individual job steps, and `sql` defines the equivalent plain SQL queries.
"""
