"""Identify languages with a bit-sliced Bloom filter of byte n-grams.

Every slot of the filter holds one bit for each language, so one look-up tells
all languages that an n-gram is typical of. A language's n-grams are those that
make up at least SHARE of its training text; their number is therefore bounded,
whatever the size of the corpus. A text's language is the one with most of the
text's distinct n-grams, after subtracting the hits that the filter gives by
chance, which follow from how full each language's bits are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from topicpulse.llm.frames import map_texts, read
from topicpulse.workspace import saved

SHARE = 1e-5
SLOTS = 1 << 20
HASHES = 3
UNKNOWN = "und"

_SPACED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def ngrams(text: bytes) -> np.ndarray:
    """All windows of four bytes of the lower-cased words, one space between them."""
    spaced = np.frombuffer(b" ".join([b"", *text.translate(_SPACED).split(), b""]), dtype=np.uint8).astype(np.uint32)
    return spaced[:-3] << 24 | spaced[1:-2] << 16 | spaced[2:-1] << 8 | spaced[3:]


def ngram_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and ``n``: how often each n-gram occurs in each language's texts."""

    def run(batches):
        counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, some in texts.items():
                grams, n = np.unique(np.concatenate([ngrams(t) for t in some]), return_counts=True)
                if lang in counts:
                    grams = np.concatenate([counts[lang][0], grams])
                    n = np.concatenate([counts[lang][1], n])
                    grams, where = np.unique(grams, return_inverse=True)
                    n = np.bincount(where, n, len(grams)).astype(np.int64)
                counts[lang] = grams, n
        for lang, (grams, n) in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n)],
                names=["lang", "gram", "n"],
            )

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    return known.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class LanguageFilter:
    """Which languages an n-gram is typical of, for any number of languages."""

    def __init__(self, grams: dict[str, np.ndarray], slots: int = SLOTS):
        self.languages = sorted(grams)
        self.slots = np.uint64(slots)
        self.bits = np.zeros((slots, max(1, -(-len(grams) // 8))), dtype=np.uint8)
        for i, lang in enumerate(self.languages):
            for places in self._places(grams[lang]):
                self.bits[places, i // 8] |= np.uint8(1 << i % 8)
        full = [(self.bits[:, i // 8] >> i % 8 & 1).mean() for i in range(len(self.languages))]
        self.by_chance = np.array(full) ** HASHES

    def _places(self, grams: np.ndarray) -> np.ndarray:
        mixed = (grams.astype(np.uint64)[None, :] + np.uint64(1)) * _FACTORS[:, None]
        return (mixed >> np.uint64(32)) % self.slots

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """How many of the distinct ``grams`` each language has, without those expected by chance."""
        first, *others = self._places(grams)
        masks = self.bits[first]
        for places in others:
            masks &= self.bits[places]
        counts = np.unpackbits(masks, axis=1, bitorder="little")[:, : len(self.languages)].sum(axis=0, dtype=np.int64)
        return np.maximum(0, counts - len(grams) * self.by_chance) / (1 - self.by_chance)

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The language and its share of the hits of the best two; UNKNOWN without a letter."""
        if not text or not self.languages or not any(map(str.isalpha, text.decode())):
            return UNKNOWN, 0.0
        hits = self.hits(np.unique(ngrams(text)))
        best = int(hits.argmax())
        rival = np.delete(hits, best).max(initial=0)
        return self.languages[best], float(hits[best] / (hits[best] + rival)) if hits[best] else 0.0


def fit_languages(docs: DataFrame, share: float = SHARE) -> LanguageFilter:
    """A filter of the n-grams that make up at least ``share`` of a language in ``docs``.

    At most ``1 / share`` n-grams a language reach the driver. Rows without a text
    or a language are left out.
    """
    counts = saved(ngram_counts(docs))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(totals, "lang").where(F.col("n") >= share * F.col("total"))
    grams: dict[str, list[int]] = {}
    for row in common.select("lang", "gram").toLocalIterator():
        grams.setdefault(row.lang, []).append(row.gram)
    return LanguageFilter({lang: np.array(some) for lang, some in grams.items()})


HELD_OUT = "pmod(crc32(cast(doc_id as string)), 5) = 0"


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a fifth of the documents is held out from fitting."""
    docs = read(spark, tables_dir, "documents")
    languages = fit_languages(docs.where(f"not {HELD_OUT}"))
    schema = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    found = map_texts(docs, schema, lambda texts: map(languages.predict, texts), ["doc_id"])
    return found.select("row.doc_id", F.expr(HELD_OUT.replace("doc_id", "row.doc_id")).alias("held_out"), "found.*")
