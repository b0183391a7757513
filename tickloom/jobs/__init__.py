"""Built-in jobs that run against an archive. Each takes ``(spark, archive)`` and returns a DataFrame.

Some jobs accept keyword arguments that override their thresholds, clock or sizes.

Jobs that write tables take a ``site`` with the target location and database. It defaults to a new scratch
warehouse, so a job can run at any time without affecting existing data.
"""
