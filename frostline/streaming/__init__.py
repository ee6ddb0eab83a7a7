"""Structured Streaming versions of the batch loads.

Late data is never dropped: revisions apply to dates of any age, and duplicates are detected however late they arrive.
There is therefore no event-time watermark and no state store. The target table holds the state, each micro-batch is
merged into it idempotently, and the streaming checkpoint only tracks which bundles have been read.
"""
