"""Structured Streaming jobs over the crime feed.

Every job reads the feed as a file stream, keeps its progress and state in a
checkpoint folder, and writes each micro-batch into its own ``batch_id``
partition with dynamic overwrite: a batch replayed after a restart rewrites
exactly its own output, so results are neither lost nor doubled.
"""
