"""reelrank: recommendation and rating analytics as Spark DataFrame jobs.

The package turns a movie-rating site's tables (catalogue, ratings, tags,
accounts, live rating events, server log lines, uploads and web requests) into
statistics, model-based and content-based recommendations, search results and
continuously refreshed real-time lists.  Every operator is a function from
DataFrames to a DataFrame, so Catalyst sees whole plans and the same code runs
on a laptop and on a cluster.

Layout:

- ``functions``  column expressions shared by many operators (tokens, hashes,
  months, rounding, ranking helpers);
- ``sources``    typed readers and writers for tables, text uploads and streams;
- ``operators``  the data work: lookups, joins, aggregates, rankings,
  similarity, matrix factorisation, search, blending and table maintenance;
- ``streaming``  Structured Streaming jobs built from the operators;
- ``plans``      end-to-end jobs and bulk route answers over a folder of tables.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
