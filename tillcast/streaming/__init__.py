"""Structured Streaming jobs that incrementally update a table as files arrive.

Each call processes the files added since the last call with the same ``out_dir``, then stops and returns the
table. Run the jobs on a schedule; an interrupted job resumes from its checkpoint.
"""
