"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint under the session's shared
checkpoint folder (``spark.checkpoint.dir``), so a stopped job resumes where
it left off; sinks are written per micro-batch id, and a batch replayed
after a failure finds its committed output and writes nothing again.
"""
