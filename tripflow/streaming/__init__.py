"""Structured Streaming jobs that incrementally update tables from incoming trip files.

A streaming job takes the trip stream and an output directory and returns a writer, which
``inbox.start`` runs. Each ``stream_*`` function runs one such job over the stored input files.

The jobs use no watermarks, so late data is never dropped. The state this requires grows with the
number of trips, so it is kept in tables on shared storage rather than in the executors' state
stores. Micro-batch writes are idempotent, which gives exactly-once results across restarts.
"""
