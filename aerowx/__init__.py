"""Airport weather analytics on Spark.

The package turns landed weather-service records -- observation reports
(METAR), forecast bulletins (TAF) and the raw HTTP responses they came in --
into typed, deduplicated bronze tables, enriched silver tables, forecast
verification pairs and gold reports (current conditions, forecast accuracy,
operational risk), plus episode detection, data-quality checks and
streaming variants of the same jobs.

Layout:

* ``sources``   -- table readers with explicit schemas, response decoding,
  raw JSON landing and scanning.
* ``functions`` -- column expressions: parsers, category ladders, scores,
  surrogate keys, exact rounding.
* ``operators`` -- reusable DataFrame operators: last-write-wins,
  top-1 per group, the bucketed interval join, distributed ordered scans
  for gaps-and-islands, size-checked dimension joins, quality checks.
* ``plans``     -- the tables and reports, each a function of DataFrames.
* ``streaming`` -- Structured Streaming jobs for incremental intake,
  upserts and live boards.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
