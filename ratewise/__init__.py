"""ratewise: a Spark-native analytics engine for rating data.

Members of a dating site rate each other and viewers score movies. ratewise
ingests those ratings, in batch and as streams, into keyed tables that keep the
latest value per key, and computes activity statistics, per-group summaries,
graph rankings and movie statistics on top of them, all as DataFrame plans.

Layout:

- ``functions``: column expressions (line parsing, formatting, time stamping, score reading).
- ``operators``: DataFrame-to-DataFrame jobs (positions, activity, graph, feed, movies, sketches).
- ``sources``: input readers, keyed tables, catalog registration and the message log.
- ``streaming``: Structured Streaming jobs over the rating feed.
- ``plans``: end-to-end jobs that read a folder of input tables and return a result.
"""

__version__ = "0.1.0"
