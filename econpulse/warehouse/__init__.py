"""The warehouse and the jobs that write to it. Every job can be safely interrupted and rerun.

Functions that take a session and a directory dry-run a job on a copy of that directory's tables
and return the result; the source directory is never modified.
"""
