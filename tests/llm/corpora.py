"""Small made-up corpora that hold the odd cases every operator has to take."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ta ri mo ne su ka lo vi pe du ba ge".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, found int, id long, key int, words int, _hash int"


def prose(seed: int, n_words: int) -> str:
    """Invented words in lines of ten."""
    r = random.Random(seed)
    tokens = ["".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(n_words)]
    return "\n".join(" ".join(tokens[i : i + 10]) for i in range(0, n_words, 10))


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents with columns whose names the operators use inside."""
    rows = [(i, t, None, None, None if t is None else len(t), "r", 1, None, 2, 3, 4) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


#: Null and empty texts, a null id, blanks only, a very long text and a repeated row.
ODD = [(1, None), (2, ""), (None, "some words here"), (3, " \n\t "), (4, prose(4, 30_000)), (5, "the same row"), (5, "the same row")]
