"""Structured Streaming jobs.

Archive crawls deliver records months late, so the jobs use no watermarks and never drop late data.
Each job stores its checkpoint with its output and commits every micro-batch under its batch ID,
so a restarted stream neither loses nor duplicates data. With ``interval=None`` a job processes
the available data and stops; with a trigger interval such as ``"1 minute"`` it keeps running.
"""
