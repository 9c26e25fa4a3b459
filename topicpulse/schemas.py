"""Declared schemas of the landed tables.

Every reader passes one of these to Spark, so nothing is inferred and a
streaming read can start on an empty folder.
"""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

POSTS = StructType(
    [
        StructField("post_id", LongType()),
        StructField("poll_id", LongType()),
        StructField("author", StringType()),
        StructField("lang", StringType()),
        StructField("text", StringType()),
        StructField("created_at", TimestampType()),
        StructField("fetched_at", TimestampType()),
    ]
)

TOPIC_LOG = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("timestamp", TimestampType()),
        StructField("timestamp_type", IntegerType()),
    ]
)

SEARCH_POLLS = StructType(
    [
        StructField("poll_id", LongType()),
        StructField("query_id", LongType()),
        StructField("started_at", TimestampType()),
        StructField("finished_at", TimestampType()),
        StructField("status", StringType()),
        StructField("http_status", IntegerType()),
        StructField("error_message", StringType()),
    ]
)

KEYWORD_QUERIES = StructType(
    [
        StructField("query_id", LongType()),
        StructField("query", StringType()),
        StructField("lang", StringType()),
        StructField("created_at", TimestampType()),
    ]
)

WORD_LISTS = StructType(
    [
        StructField("list_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

# The sink's layout: four nullable strings, as the SQL table stores them.
SENTIMENT_LOG = StructType(
    [
        StructField("topic", StringType()),
        StructField("sentimentPos", StringType()),
        StructField("sentimentNeg", StringType()),
        StructField("timestamp", StringType()),
    ]
)

CONSUMER_COMMITS = StructType(
    [
        StructField("consumer", StringType()),
        StructField("topic", StringType()),
        StructField("partition", LongType()),
        StructField("next_offset", LongType()),
        StructField("committed_at", TimestampType()),
    ]
)

POST_LINKS = StructType(
    [
        StructField("post_id", LongType()),
        StructField("kind", StringType()),
        StructField("target_id", LongType()),
    ]
)

TABLES = {
    "posts": POSTS,
    "topic_log": TOPIC_LOG,
    "search_polls": SEARCH_POLLS,
    "keyword_queries": KEYWORD_QUERIES,
    "word_lists": WORD_LISTS,
    "sentiment_log": SENTIMENT_LOG,
    "consumer_commits": CONSUMER_COMMITS,
    "post_links": POST_LINKS,
}
