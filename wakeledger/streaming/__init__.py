"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each ``keep_*`` function takes a streaming DataFrame and returns a writer; the caller sets the
trigger and starts it. Each ``stream_*`` job runs that writer over all available data and returns
the stored result. It ingests new files from its ``feed`` folder or, if none is given, backfills
from the source table.
"""
