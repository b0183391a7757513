"""Structured Streaming jobs.

Each job is a function that returns a configured ``DataStreamWriter``. Pass it to ``runner.run_available_now`` for
a scheduled run, or to ``runner.run_continuously`` to keep it running. Checkpoints are stored under the warehouse,
so a job resumes where it stopped, and retrying a failed batch is idempotent.
"""
