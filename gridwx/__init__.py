"""gridwx: electricity load and weather-station analytics on Spark.

The package turns raw load payloads (JSON arrays landed per request window) and
hourly weather-station files (Latin-1 CSV with a station preamble) into typed,
deduplicated Silver tables, daily Gold tables per load area, and a 0-100
peak-risk score per area and day, with reports and data-quality audits on top.

Layout:

* ``functions``  column expressions (text folding, number and time parsing, paths, statistics)
* ``sources``    readers for landed files and stored tables, archive expansion, fetchers
* ``operators``  DataFrame -> DataFrame steps (quality checks, deduplication, rollups, scoring, reports)
* ``plans``      composed jobs (Silver, Gold, dashboard slices, refresh and merge)
* ``streaming``  Structured Streaming versions of the Silver jobs
"""

__version__ = "0.1.0"
