"""encore: Spark jobs for loading keyed records and analysing ordered lists.

The package loads concert-history data (shows, setlists, users and the shows
each user attended) incrementally and per key, stages it into typed tables,
gates it with data-quality checks and answers recency questions: when an item
first and last appeared, in which slot of a list, and how many sessions ago.

Layout:

* ``sources``   - raw table schemas, the era seed, response parsing, fan-out fetch
* ``functions`` - column expressions: strict casts, row-to-JSON
* ``operators`` - DataFrame -> DataFrame transformations (staging, setlist
  analytics, attendance analytics, merges, key selection, quality checks)
* ``plans``     - jobs with side effects: writes, loads, sweeps, model builds
* ``streaming`` - Structured Streaming merges of landed batches
* ``jobs``      - one ``(spark, root)`` entry per published query, reading the
  landed tables under ``root``
"""

__all__ = ["concert", "session", "jobs"]
