"""lakesync: keep analytical copies of operational tables current with Spark.

The package merges full-load snapshots and insert/update/delete change logs
into current tables, builds hashed-key dimensions from flat exports, flattens
nested order documents, reconciles sources against targets, and parses,
filters and lands message streams.

Layout:

* ``functions`` -- ``Column`` to ``Column`` helpers (keys, JSON, calendar, money).
* ``operators`` -- ``DataFrame`` to ``DataFrame`` transforms (merge, audits, joins).
* ``sources`` / ``sinks`` -- file, JDBC and topic readers and writers.
* ``plans`` -- batch jobs wiring sources, operators and sinks together.
* ``streaming`` -- Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
