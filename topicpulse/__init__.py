"""topicpulse: keyword-routed lexicon sentiment on Spark.

Posts are routed to every keyword of a saved search query that their
lower-cased text contains, each post is scored by counting the positive and
negative word-list entries among its space-separated tokens, and the counts
are totalled per keyword, per micro-batch, per poll or per hour.  Every step is
a ``DataFrame -> DataFrame`` function built from Spark's own expressions, so
the same code serves batch jobs and Structured Streaming.

Sub-packages:

* ``sources``   -- declared-schema readers for the landed tables and word lists
* ``functions`` -- Column expressions for lower-casing, tokens, decoding, stamps
* ``operators`` -- routing, scoring, totals, log and poll analytics
* ``sinks``     -- topic-log publishing, SQL (JDBC) append, keyed table writes
* ``streaming`` -- micro-batch jobs with checkpoints and idempotent sinks
* ``plans``     -- end-to-end jobs that read a folder of tables and return results
"""

__version__ = "0.1.0"
