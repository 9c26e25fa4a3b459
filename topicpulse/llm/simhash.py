"""Near-duplicate documents by SimHash, found through Golay-code keys.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
text's word shingles. Fingerprints within three bits of each other are linked.

Candidates come from the perfect binary Golay code, which has a codeword within
three bits of every 23-bit word. A fingerprint is cut into four blocks of 16
bits. Of two fingerprints that differ in at most three bits, one block is equal
(first pigeonhole), and of the two halves of the other 48 bits one differs in at
most one bit (second pigeonhole). A half's keys are the indices of all codewords
within four bits of it, one to six of them, and halves that differ in one bit
always share a key. So the pair meets under (block, equal bits, half, index), and
there its distance is checked.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from topicpulse.llm.frames import join_sized, map_texts, read
from topicpulse.llm.links import compare_within, spanning
from topicpulse.operators.groups import components
from topicpulse.workspace import saved

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42

_GENERATOR = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the Golay code
_PIECE = 1 << 15


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of all shingles of ``size`` words, repeats included; 0 without words."""
    tokens = text.lower().split() if text else []  # on bytes, both know ASCII only
    if not tokens:
        return 0
    shingles = [b" ".join(s) for s in zip(*(tokens[i:] for i in range(size)))] or [b" ".join(tokens)]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(shingles), _PIECE):
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles[at : at + _PIECE]], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<u8")[0])


def _syndrome(words: np.ndarray) -> np.ndarray:
    """The remainder of 23-bit polynomials divided by the generator."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (_GENERATOR << (bit - 11)), rest)
    return rest


@lru_cache(maxsize=1)
def _nearby() -> np.ndarray:
    """For each syndrome the error patterns of up to four bits that have it, padded with the first."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    by_syndrome: list[list[int]] = [[] for _ in range(2048)]
    for pattern, syndrome in zip(patterns.tolist(), _syndrome(patterns).tolist()):
        by_syndrome[syndrome].append(pattern)
    return np.array([found + found[:1] * (6 - len(found)) for found in by_syndrome])


def golay_indices(words: np.ndarray) -> np.ndarray:
    """Six indices (0 .. 4095) of codewords within four bits of each 23-bit word; repeats fill up."""
    return (words[:, None] ^ _nearby()[_syndrome(words)]) >> 11


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All distinct (row, key) pairs of unsigned 64-bit fingerprints."""
    rows, found = [], []
    for block in range(4):
        equal = (prints >> np.uint64(16 * block) & np.uint64(0xFFFF)).astype(np.int64)
        low = prints & np.uint64((1 << 16 * block) - 1)
        high = prints >> np.uint64(16 * block) >> np.uint64(16)
        rest = (low | high << np.uint64(16 * block)).astype(np.int64)
        for half in range(2):
            indices = np.sort(golay_indices(rest >> 24 * half & 0x7FFFFF), axis=1)
            new = np.ones(indices.shape, dtype=bool)
            new[:, 1:] = indices[:, 1:] != indices[:, :-1]
            row, _ = np.nonzero(new)
            rows.append(row)
            found.append(((block << 1 | half) << 28) | equal[row] << 12 | indices[new])
    return np.concatenate(rows), np.concatenate(found)


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed long."""
    schema = StructType([StructField("print", LongType())])
    signed = lambda texts: (((p ^ 1 << 63) - (1 << 63),) for p in (fingerprint(t, size) for t in texts))
    return map_texts(docs, schema, signed, ["doc_id"]).select("row.doc_id", "found.print")


def near_prints(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links between ids whose fingerprints differ in at most ``most_bits`` (up to 3).

    ``prints`` has distinct ``print`` and a long ``id`` for each. The links connect
    all that such pairs connect; pairs that are connected anyway may be left out.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("the keys find pairs that differ in up to 3 bits")

    def spread(batches):
        for batch in batches:
            row, key = keys(batch.column("print").to_numpy().view(np.uint64))
            taken = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(key), *taken.columns], names=["key", *batch.schema.names])

    def near(group: pa.Table, _) -> pa.Table:
        values = group.column("print").to_numpy().view(np.uint64)
        linked = np.bitwise_count(values[:, None] ^ values[None, :]) <= most_bits
        np.fill_diagonal(linked, False)
        ends, roots = spanning(linked, group.column("id").to_numpy())
        return pa.table({"id": ends, "to": roots})

    keyed = prints.select("id", "print").mapInArrow(spread, "key long, id long, print long")
    return compare_within(keyed, "key", "print", near, "id long, to long").distinct()


def near_duplicate_groups(docs: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id``, the smallest id that links lead to.

    Null and empty texts have fingerprint 0, which is linked like any other.
    Copies of a row get the same group. A null id never names a group; a group of
    null ids alone has none. An empty table gives no rows.
    """
    prints = saved(fingerprints(docs))
    classes = saved(prints.groupBy("print").agg(F.min("doc_id").alias("id")))
    groups = components(near_prints(classes.where("id is not null"), most_bits))
    named = classes.join(groups, "id", "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group. Rows with a null id can't be told apart and stay."""
    groups = near_duplicate_groups(docs)
    gone = saved(groups.where("doc_id <> component_id").select("doc_id").distinct())
    return join_sized(docs, gone, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
