"""cinetidy: clean, profile and analyse a film and television catalogue with Spark.

The library turns the seven raw catalogue tables (people, titles, localised titles,
episodes, credits, ratings and crews) plus two feeds (raw title dump lines and rating
snapshots) into typed, analysis-ready DataFrames. Every operator is a plain function
over DataFrames built from Spark's own functions, so Catalyst plans and distributes
all of the work.

Layout:
    functions/  column expressions (list splitting, flag rules, integer checks, names)
    operators/  table operators (filters, fills, group modes, joins, profiling)
    sources/    raw-table readers, TSV storage, completion marks and versioned folders
    plans/      the table cleaning pipelines and the catalogue reports built on them
    streaming/  Structured Streaming jobs over the rating feed and the dump lines
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
