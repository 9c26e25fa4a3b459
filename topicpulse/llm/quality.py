"""Score document quality with a factorisation machine.

A document becomes a sparse vector: its hashed words, classes of its structure
(share of symbols, capitals and digits, word and line lengths, repetition and
so on) and, if asked for, classes of metadata columns. The machine has a weight
and a short vector for each feature and adds up the products of all pairs of
features. The sum over pairs is half the difference between the squared sum and
the sum of squares, so scoring takes time linear in the number of features.

The model is fitted on the driver from at most ``sample_rows`` labelled rows
(default SAMPLE_ROWS), chosen by a hash of their ids. Scoring reads every text
whole.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from topicpulse.llm.frames import map_texts, read

SAMPLE_ROWS = 12_000
WORD_SLOTS = 1 << 15
RANK = 6
EPOCHS = 4
BATCH = 128
_CLASSES = 16
_META_SLOTS = 256


def _structure(text: bytes, tokens: list[bytes], counts: Counter) -> list[float]:
    """Shares between 0 and 1, and logarithms of lengths scaled to about that range."""
    size = max(1, len(text))
    values = np.frombuffer(text, dtype=np.uint8)
    kinds = np.bincount(values, minlength=256)
    n, lines = max(1, len(tokens)), text.split(b"\n")
    long_lines = [x for x in lines if len(x) > 20]
    return [
        np.log2(size) / 20,
        kinds[65:91].sum() / size,
        kinds[48:58].sum() / size,
        5 * (kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum()) / size,
        20 * (kinds[35:39].sum() + kinds[42] + kinds[60:63].sum() + kinds[124] + kinds[33]) / size,
        sum(map(len, counts)) / max(1, len(counts)) / 20,
        len(counts) / n,
        4 * max(counts.values(), default=0) / n,
        np.log2(1 + n / len(lines)) / 10,
        1 - len(set(long_lines)) / max(1, len(long_lines)),
        kinds[128:].sum() / size,
    ]


N_STRUCTURE = 11
META_AT = WORD_SLOTS + N_STRUCTURE * _CLASSES
N_FEATURES = META_AT + _META_SLOTS


def features(text: bytes | None, metadata: list[str]) -> np.ndarray:
    """Feature numbers of a text: structure first, then metadata, then distinct words."""
    text = text or b""
    tokens = text.lower().split()
    counts = Counter(tokens)
    classes = np.clip(np.array(_structure(text, tokens, counts)) * _CLASSES, 0, _CLASSES - 1).astype(np.int32)
    fixed = WORD_SLOTS + np.arange(N_STRUCTURE) * _CLASSES + classes
    meta = [META_AT + zlib.crc32(v.encode()) % _META_SLOTS for v in metadata]
    hashed = np.fromiter(map(zlib.crc32, counts), dtype=np.uint32, count=len(counts)) % WORD_SLOTS
    return np.concatenate([fixed, meta, hashed]).astype(np.int32)


class FactorisationMachine:
    """Weights and vectors of the features; words share one unit of length."""

    def __init__(self, seed: int = 1):
        self.bias = 0.0
        self.table = np.random.default_rng(seed).normal(0, 0.01, (N_FEATURES, RANK + 1)).astype(np.float32)
        self.table[:, 0] = 0

    @staticmethod
    def _values(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(r) for r in rows])
        flat = np.concatenate(rows)
        of = np.repeat(np.arange(len(rows)), sizes)
        is_word = flat < WORD_SLOTS
        n_words = np.bincount(of[is_word], minlength=len(rows))
        x = np.where(is_word, 1 / np.sqrt(np.maximum(1, n_words))[of], 1.0).astype(np.float32)
        return flat, of, x

    def _sums(self, flat, x, starts):
        """The weighted sum of each row, and the sums behind its pairs."""
        terms = self.table[flat] * x[:, None]
        sums = np.add.reduceat(terms, starts, axis=0)
        squares = np.add.reduceat(np.square(terms[:, 1:]), starts, axis=0)
        raw = self.bias + sums[:, 0] + 0.5 * (np.square(sums[:, 1:]) - squares).sum(axis=1)
        return terms, sums, raw

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1 for each row of feature numbers."""
        flat, of, x = self._values(rows)
        starts = np.searchsorted(of, np.arange(len(rows)))
        raw = self._sums(flat, x, starts)[2].astype(np.float64)
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.05) -> None:
        """Logistic loss, by stochastic gradient steps scaled per parameter (AdaGrad)."""
        random = np.random.default_rng(2)
        past = np.full_like(self.table, 1e-6)
        past_bias = 1e-6
        for _ in range(epochs):
            order = random.permutation(len(rows))
            for at in range(0, len(order), BATCH):
                chosen = order[at : at + BATCH]
                flat, of, x = self._values([rows[i] for i in chosen])
                terms, sums, raw = self._sums(flat, x, np.searchsorted(of, np.arange(len(chosen))))
                error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]
                slope = np.empty_like(terms)
                slope[:, 0] = 1
                slope[:, 1:] = sums[of, 1:] - terms[:, 1:]
                slope *= (x * error[of] / len(chosen))[:, None]
                used, where = np.unique(flat, return_inverse=True)
                step = np.stack([np.bincount(where, slope[:, k], len(used)) for k in range(RANK + 1)], axis=1)
                step += 1e-6 * self.table[used]
                past[used] += np.square(step)
                self.table[used] -= rate * step / np.sqrt(past[used])
                past_bias += float(error.mean()) ** 2
                self.bias -= rate * float(error.mean()) / np.sqrt(past_bias)


def _metadata(docs: DataFrame, metadata: list[str]):
    """An array of ``name=class`` for the columns in ``metadata``; numbers are classed by magnitude."""
    kinds = dict(docs.dtypes)

    def classed(name: str):
        column = F.col(f"`{name}`")
        if re.match("(big|small|tiny)?int|double|float|decimal", kinds[name]):
            column = F.floor(F.log2(F.abs(column) + 1))
        return F.concat(F.lit(f"{name}="), F.coalesce(column.cast("string"), F.lit("null")))

    return F.array(*map(classed, metadata)).cast("array<string>")


def _numbered(texts, metadata):
    for text, values in zip(texts, metadata):
        yield features(text, values)


def fit_quality(
    docs: DataFrame, labels: DataFrame, metadata: list[str] | None = None, sample_rows: int = SAMPLE_ROWS
) -> FactorisationMachine:
    """A machine fitted on up to ``sample_rows`` documents with a label in ``labels``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with a null in either
    are left out. Without any labelled document every score is one half.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).withColumnRenamed("quality", "_quality")
    labelled = docs.join(F.broadcast(chosen), "doc_id")  # at most sample_rows rows of two numbers
    schema = StructType([StructField("features", BinaryType())])
    found = map_texts(
        labelled,
        schema,
        lambda texts, beside: ((f.tobytes(),) for f in _numbered(texts, beside)),
        ["doc_id", "_quality"],
        beside=_metadata(docs, metadata or []),
    )
    rows = sorted(found.select("row.*", "found.features").collect())
    model = FactorisationMachine()
    if rows:
        model.fit([np.frombuffer(r.features, np.int32) for r in rows], np.array([r._quality for r in rows], np.float32))
    else:
        model.table[:] = 0
    return model


def score_quality(
    docs: DataFrame, model: FactorisationMachine, metadata: list[str] | None = None, keep: list[str] | None = None
) -> DataFrame:
    """``row`` (the columns in ``keep``) and ``score``, the probability that quality is 1.

    Null and empty texts are scored by their structure, like any other.
    """
    schema = StructType([StructField("score", DoubleType())])

    def score(texts, beside):
        return ((float(s),) for s in model.score(list(_numbered(texts, beside)))) if texts else ()

    found = map_texts(docs, schema, score, keep, beside=_metadata(docs, metadata or []))
    return found.select("row", "found.score")


METADATA = ["n_chars"]
HELD_OUT = "pmod(crc32(cast(doc_id as string)), 3) = 1"


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a third of the labels is held out from fitting."""
    docs = read(spark, tables_dir, "documents")
    model = fit_quality(docs, read(spark, tables_dir, "labels").where(f"not {HELD_OUT}"), METADATA)
    scored = score_quality(docs, model, METADATA, ["doc_id"]).select("row.doc_id", "score")
    return scored.select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score one half or more, with the columns they came with."""
    scored = score_quality(docs, fit_quality(docs, labels, METADATA), METADATA)
    return scored.where("score >= 0.5").select("row.*")
