"""Structured Streaming jobs over the event feed and the CSV landing folder.

Each job reads a folder of files as a stream, keeps its state in the
checkpoint folder it is given, and writes its results with ``foreachBatch``
into folders named by batch id, so a replayed batch overwrites its own output
and a restart neither repeats nor skips work.
"""
