"""Structured Streaming versions of the running jobs.

Each job takes a streaming DataFrame (any source: files landing in a folder,
a message bus ...), keeps its progress and state in a checkpoint folder and
maintains a result table.  Result tables are append-only change logs
(:mod:`reelframe.sources.changelog`): each micro-batch appends the new values
of the keys it touched, readers see the newest value per key, and a batch
replayed after a failure finds its version committed and is skipped, so a
restart neither loses nor double-counts rows.
"""
