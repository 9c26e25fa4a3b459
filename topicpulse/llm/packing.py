"""Pack tokenised documents into training sequences by vector best fit.

A document's token ids end with a separator id. A document longer than a
sequence is cut into full pieces, with the odd piece first. Pieces are packed
under three capacities at once: tokens, pieces per sequence, and attention cost
(the sum of squared piece lengths, which is what attention within documents
costs). Pieces are placed from long to short; each goes to the open sequence
whose residual capacities have the smallest weighted norm after taking it, among
those with room in every respect, or to a new sequence.

With the limits set here only the tokens can run out: 1024 tokens are never more than
1024 pieces, and never cost more than 1024 squared. The other two capacities only weigh
in the choice of a sequence.

Pieces are dealt by hash into groups of a bounded number of rows that are packed
independently, so the work grows with the corpus and no task sees more than one
group at a time. A group wastes at most a few sequences out of thousands.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from topicpulse.llm.frames import map_texts, read

SEQUENCE_TOKENS = 1024
SEQUENCE_PIECES = 1024
SEQUENCE_COST = SEQUENCE_TOKENS**2
SEPARATOR = 2
GROUP_ROWS = 20_000

_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=table, special_tokens={_END_OF_TEXT: len(table)})


def vocabulary_file() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_pieces(
    docs: DataFrame, keep: list[str], vocabulary: str | None = None, most: int = SEQUENCE_TOKENS
) -> DataFrame:
    """The token ids of every text, cut into pieces of at most ``most`` ids.

    Returns the columns in ``keep`` and ``piece`` (from 0), ``start`` (ids of
    the document before the piece), ``length`` and ``ids`` (little-endian
    unsigned 32-bit). Only the first piece may be shorter than ``most``. A null
    or empty text is the separator alone. The driver reads ``vocabulary`` (BPE
    ranks, default ``vocabulary_file()``) and sends it along.
    """
    with open(vocabulary or vocabulary_file(), "rb") as file:
        ranks = file.read()

    def cut(texts):
        encoding = _encoding(ranks)
        for text in texts:
            ids = encoding.encode(text.decode(), allowed_special="all") if text else []
            ids.append(SEPARATOR)
            whole = np.array(ids, dtype="<u4").tobytes()
            first = (len(ids) - 1) % most + 1
            cuts = [0, *range(first, len(ids) + 1, most)]
            yield ([(start, whole[4 * start : 4 * end]) for start, end in zip(cuts, cuts[1:])],)

    piece = StructType([StructField("start", LongType()), StructField("ids", BinaryType())])
    found = map_texts(docs, StructType([StructField("pieces", ArrayType(piece))]), cut, keep)
    return found.select("row", F.posexplode("found.pieces").alias("piece", "of")).select(
        *[F.col(f"row.`{c}`") for c in keep],
        "piece",
        "of.start",
        F.expr("cast(octet_length(of.ids) div 4 as long)").alias("length"),
        "of.ids",
    )


def best_fit(lengths: np.ndarray, capacities: tuple[int, int, int], weights: tuple[float, float, float]):
    """Bin and offset of each piece; ``capacities`` are tokens, pieces and attention cost."""
    order = np.argsort(-lengths, kind="stable")
    needs = np.stack([lengths, np.ones_like(lengths), lengths * lengths]).astype(np.float64)
    scale = np.sqrt(np.array(weights, dtype=np.float64)) / np.array(capacities, dtype=np.float64)
    bins, offsets = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    alone = int(np.searchsorted(-lengths[order], -capacities[0], side="right"))
    bins[order[:alone]] = np.arange(alone)
    smallest = needs[:, order[-1]] if len(lengths) else None
    room, names, used, opened = np.empty((3, len(lengths))), np.empty(len(lengths), np.int64), 0, alone
    for turn, item in enumerate(order[alone:]):
        if turn % 512 == 0:  # sequences that can't take even the shortest piece are closed
            still = (room[:, :used] >= smallest[:, None]).all(axis=0)
            left = int(still.sum())
            room[:, :left], names[:left], used = room[:, :used][:, still], names[:used][still], left
        need = needs[:, item]
        after = room[:, :used] - need[:, None]
        fits = np.flatnonzero(after.min(axis=0) >= 0) if used else ()
        if len(fits):
            at = fits[np.square(after[:, fits] * scale[:, None]).sum(axis=0).argmin()]
        else:
            at, used = used, used + 1
            room[:, at], names[at], opened = capacities, opened, opened + 1
        bins[item], offsets[item] = names[at], capacities[0] - room[0, at]
        room[:, at] -= need
    return bins, offsets


def pack(
    pieces: DataFrame,
    identity: list[str],
    rows: int,
    most_tokens: int = SEQUENCE_TOKENS,
    most_pieces: int = SEQUENCE_PIECES,
    most_cost: int = SEQUENCE_COST,
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1),
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` of each in its sequence.

    ``identity`` names the columns that tell pieces apart and ``rows`` is about
    how many there are; together they deal the pieces into groups, the same way
    on every run. No piece may be longer than ``most_tokens``. Pieces that are equal in ``identity`` are packed as
    separate pieces. An empty table gives no rows.
    """
    if most_cost < most_tokens**2 or most_pieces < 1:
        raise ValueError("every piece of at most most_tokens has to fit into an empty sequence")
    groups = max(1, -(-rows // GROUP_ROWS))
    capacities = (most_tokens, most_pieces, most_cost)

    def place(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        bins, offsets = best_fit(table.column("length").to_numpy(), capacities, weights)
        base = table.column("_group")[0].as_py() << 32
        return (
            table.drop_columns(["_group"])
            .append_column("sequence_id", pa.array(bins + base))
            .append_column("offset", pa.array(offsets))
        )

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*identity), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(place, schema)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document goes: its sequence, offset and a checksum of its ids."""
    pieces = token_pieces(docs, ["doc_id"]).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack(pieces, ["doc_id", "piece"], docs.count())


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read(spark, tables_dir, "documents"))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that carry ``ids``."""
    placed = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # one sequence's pieces, bounded by its capacities
    return packed.groupBy("sequence_id").agg(placed.alias("placed")).select(
        "sequence_id", F.aggregate("placed", F.lit(b""), lambda done, p: F.concat(done, p["ids"])).alias("ids")
    )
