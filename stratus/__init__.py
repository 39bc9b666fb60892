"""stratus: daily weather observations as a Spark star schema.

The package turns stored weather-API responses into raw observation and
station tables, keeps the newest version of every overlapping record, builds
and incrementally merges a star schema (station and city dimensions, a daily
fact) and checks it with a suite of data-quality assertions. Everything is
expressed as DataFrame operations so that Catalyst plans the work and the
cluster scales it.

Sub-packages:

* ``functions``  column expressions (city from address, moon-phase label, ids)
* ``operators``  generic DataFrame operators (newest row per key, reference
  validation, keyed merge, data checks)
* ``sources``    readers and writers (raw tables, seed CSV, API responses,
  landing in NDJSON or CSV)
* ``plans``      the weather jobs built from the operators
* ``streaming``  the same jobs maintained continuously with Structured Streaming
"""

__all__ = ["session", "schemas"]
