"""Structured Streaming jobs that update tables as readings and articles arrive.

No job sets a watermark, because revisions can arrive years late and must still be applied. Each job
keeps its checkpoint and tables in one directory and writes batches idempotently, so a restart
neither loses nor duplicates rows. Functions that take a session and a table directory process all
available data and return the result.
"""
