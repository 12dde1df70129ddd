"""Streaming jobs that incrementally update a result as Parquet files land in a directory.

Each run processes the files added since the previous run, then stops. Checkpoints and state are stored in
the job's ``output`` directory, so rerunning with the same directory processes each row exactly once.
"""
