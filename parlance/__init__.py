"""Spark jobs that prepare a speech corpus: crawl listings, track downloads,
cut recordings into speech chunks, and collect and re-score transcripts.

Layout:
  functions/  column expressions (paths, tags, typed fields)
  sources/    readers for the raw tables, XML listings, ARPA text, CSV cache
  operators/  DataFrame -> DataFrame transforms, one module per stage
  plans/      whole jobs: read tables under a root folder, run, write
  streaming/  incremental forms of the crawl, download ledger and results
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
