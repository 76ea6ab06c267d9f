"""Structured Streaming versions of the alerts, rollups, counter deltas and ingest.

Each job reads its table as a file stream with a declared schema, keeps its
progress and state in a checkpoint, and appends results to a table. Windows are
emitted once they close under the watermark. A replay of a finite input (a
backfill) is closed explicitly with an end-of-input marker, see :mod:`.runner`.
"""
