"""Structured Streaming jobs over arriving feed files.

Every job keeps its progress in a checkpoint folder, so a restart resumes where it stopped. Sinks are
exactly-once without deleting anything: the file sink commits through its own metadata log, and the
``foreachBatch`` sinks are idempotent (a replayed batch finds its rows already present or produces
the same table again).
"""
