"""vitrine: feature preparation, causal weighting and ranking for banner
recommendation, written as Spark DataFrame jobs.

Layout:
  functions/  column expressions shared by every job (seeded randomness,
              label cleaning, clipping, exact quantiles, prefix sums)
  sources/    table readers, the canonical inputs (first deliveries, current
              profiles, step rows, evaluation sets), exports, state storage
  operators/  DataFrame -> DataFrame building blocks (cleaning, encoding,
              profiling, features, hierarchies, splits, weights, metrics,
              ranking, embeddings, models)
  plans/      the named jobs: each takes (spark, table_dir) and returns a
              DataFrame
  streaming/  Structured Streaming jobs over the impression feed
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
