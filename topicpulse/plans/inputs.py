"""Shared inputs of the jobs: tables, a query's keywords and the merged lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicpulse.operators.lexicon import InlineLexicon, inline_from_lines, lexicon_merge
from topicpulse.sources.keywords import query_keywords
from topicpulse.sources.tables import read_table
from topicpulse.sources.word_lists import lexicon_load

DEFAULT_QUERY = 1


class Inputs:
    """Lazily read tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._scoring: InlineLexicon | DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def posts(self) -> DataFrame:
        return self.table("posts")

    def keywords(self, query_id: int = DEFAULT_QUERY) -> DataFrame:
        return query_keywords(self.table("keyword_queries"), query_id)

    def entries(self) -> DataFrame:
        return lexicon_load(self.table("word_lists"))

    def lexicon(self) -> DataFrame:
        return lexicon_merge(self.entries())

    def scoring_lexicon(self) -> InlineLexicon | DataFrame:
        """The lexicon for scoring: embedded when small enough, else the merged table.

        Built once per job; reading the lines also checks that the lists exist.
        """
        if self._scoring is None:
            lex = inline_from_lines(self.table("word_lists"))
            self._scoring = lex if lex is not None else self.lexicon()
        return self._scoring
