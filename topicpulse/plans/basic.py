"""Jobs for the pipeline's building blocks: scans, word lists, keywords, filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicpulse.operators import lexicon as lexicon_ops
from topicpulse.operators import lint
from topicpulse.operators import posts as post_ops
from topicpulse.operators.routing import keyword_search as search
from topicpulse.plans.inputs import DEFAULT_QUERY, Inputs
from topicpulse.sources import keywords as kw
from topicpulse.sources.word_lists import lexicon_load as load_entries


def post_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed posts read with the declared schema: ``post_id, author, lang, text``."""
    return post_ops.post_scan(Inputs(spark, tables_dir).posts)


def lexicon_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-list entries with polarity, one per non-empty line."""
    return load_entries(Inputs(spark, tables_dir).table("word_lists"))


def lexicon_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One polarity per distinct entry; the negative list wins."""
    return Inputs(spark, tables_dir).lexicon()


def lexicon_lint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lexicon_ops.lexicon_lint(Inputs(spark, tables_dir).table("word_lists"))


def keyword_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved query split into ``query_id, position, topic``."""
    return kw.keyword_table(Inputs(spark, tables_dir).table("keyword_queries"))


def keyword_lint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lint.keyword_lint(Inputs(spark, tables_dir).table("keyword_queries"))


def keyword_search(spark: SparkSession, tables_dir: str, query_id: int = DEFAULT_QUERY) -> DataFrame:
    """Distinct ids of posts in any language that mention a keyword of the query."""
    src = Inputs(spark, tables_dir)
    return search(src.posts, src.keywords(query_id))


def lang_filter(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    return post_ops.lang_filter(Inputs(spark, tables_dir).posts, lang)


def since_id_filter(spark: SparkSession, tables_dir: str, since_id: int = 0) -> DataFrame:
    return post_ops.since_id_filter(Inputs(spark, tables_dir).posts, since_id)


def max_id_cursor(spark: SparkSession, tables_dir: str, previous: int = 0) -> DataFrame:
    return post_ops.max_id_cursor(Inputs(spark, tables_dir).posts, previous)


def post_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_ops.post_dedupe(Inputs(spark, tables_dir).posts)


def daily_volume_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_ops.daily_volume_by_lang(Inputs(spark, tables_dir).posts)
