"""Data sources and sinks: table schemas, feeds, snapshots, the inbox and the warehouse."""
