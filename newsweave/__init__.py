"""newsweave: news feed analytics as Spark DataFrame operators.

The package ingests RSS and Atom feeds (batch or streaming), deduplicates and
labels articles, and turns each week's coverage into digests, topic models and a
knowledge graph with centrality, community and week-over-week metrics.

Layout:

* ``functions`` - Column builders (date parsing, tokenizing, host extraction).
* ``sources``   - readers and writers (Parquet tables, feed documents, CSV).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``streaming`` - Structured Streaming ingest of the article topic.
* ``plans``     - runnable jobs of ``(spark, folder)`` that read the stored
  tables and compose the operators.
"""

__version__ = "0.1.0"
