"""postlens: Spark-native feature extraction for archives of social-media posts.

The package turns raw JSON activity archives into a typed posts table, tags
posts with US places taken from free-text profile locations, and derives
features (word counts per place, year mentions in context, text-length
histograms, location samples, activity reports, graph and sketch summaries).

Every operator is a lazy DataFrame-to-DataFrame function built from Spark's own
functions, so Catalyst can prune columns, push filters into the Parquet scan
and plan partial aggregations.

Layout:
    functions/   column expressions (tokens, years, places, time parsing)
    sources/     table readers, archive scanners and output writers
    operators/   DataFrame transformations grouped by topic
    plans/       named queries and command-line jobs over a table folder
    streaming/   Structured Streaming jobs over a landing archive
"""

__version__ = "0.1.0"
