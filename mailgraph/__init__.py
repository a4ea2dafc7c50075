"""mailgraph: Spark-native analytics over email archives and message feeds.

The library turns a message feed (JSON email records) and a raw archive
(RFC 822 text) into a keyed, de-duplicated and scored email table, a
cumulative sender-to-recipient edge table, graph metrics over the stored
edges, and the read queries a dashboard needs. Every step is a Spark
DataFrame transformation; nothing is collected to the driver except
scalar parameters.

Layout:
  functions/  column expressions (text, dates, ids, sentiment)
  sources/    table readers, feed decoding, raw-message parsing, sinks
  operators/  DataFrame -> DataFrame operators (records, scoring, edges,
              graph, rankings, names, pairs, progress)
  plans/      table-level queries: (spark, base_dir) -> DataFrame
  streaming/  Structured Streaming jobs built on the same operators
"""

__version__ = "0.1.0"
