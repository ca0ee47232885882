"""Structured Streaming jobs: the sync driven by roster snapshots, and feeds read as streams.

Each job reads files as they land in a folder, keeps its progress in a
checkpoint location and writes its results through ``foreachBatch`` into
folders named by batch (or day), so a restarted query that replays a batch
overwrites exactly what that batch wrote and nothing is counted twice.
"""
