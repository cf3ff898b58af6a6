"""Structured Streaming versions of the incremental jobs.

Every sink is written per micro-batch id (overwrite of that batch's folder),
so a batch replayed after a failure rewrites the same output instead of
adding to it, and a restart from the checkpoint resumes without loss.
"""
