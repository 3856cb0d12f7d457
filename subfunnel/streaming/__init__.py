"""Structured Streaming versions of the incremental jobs.

Events stream from a Parquet table folder as files land.  There is no
lateness cut-off: a row received weeks after its event day still updates
that day.  Every query keeps its checkpoint and its output under the job's
shared folder, so a restart resumes from the checkpoint and writes no row
twice.
"""
