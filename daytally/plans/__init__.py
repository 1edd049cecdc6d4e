"""Batch jobs, organized by subject.

Each module exposes two interfaces: DataFrame transformations for use in other code, and job entry points with the
signature `(spark, data_dir)` that read tables from a data directory. Jobs that persist their own tables take that
location as `store`, defaulting to a new directory under the shared checkpoint directory.

Alongside the modules, `duckdb_sql` holds independent SQL reference implementations that the tests compare the jobs to.
"""
