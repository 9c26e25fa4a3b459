"""Find benchmark passages in documents by a prefix-filtered join on rare words.

A benchmark item is cut into all its windows of ``window`` words; an item of
fewer words is one window. Every word of a window has to occur in a document
that contains it, so one necessary word is enough to look windows up: the one
that is rarest in the corpus. For each place of such a word in a document, its
offset in the window gives the only possible start, which has to leave room for
the whole window, and the words there are then compared exactly.

The benchmark is indexed in parts of a bounded number of words, and the
documents pass one part after another. What one part finds is written before the
next is sent out, so a worker never holds more than one part's index, whatever the
size of the benchmark. Texts are never shuffled.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from topicpulse.llm.frames import map_texts, read
from topicpulse.llm.words import words
from topicpulse.workspace import saved

WINDOW = 10
PART_WORDS = 500_000

_FOUND = StructType(
    [
        StructField("n_words", LongType()),
        StructField("spans", ArrayType(ArrayType(LongType()))),
        StructField("items", ArrayType(StringType())),
    ]
)


def windows_of(tokens: list[bytes], size: int) -> list[tuple[bytes, ...]]:
    return [tuple(tokens[i : i + size]) for i in range(max(1, len(tokens) - size + 1))] if tokens else []


def word_counts(docs: DataFrame, vocabulary: frozenset[bytes]) -> Counter:
    """How often each word of ``vocabulary`` occurs in all documents."""

    def run(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                counts.update(filter(vocabulary.__contains__, words(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"]
        )

    counted = docs.select("text").mapInArrow(run, "word binary, n long")
    return Counter({bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()})


class WindowIndex:
    """The windows of some items, found through the rarest word of each."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], counts: Counter, size: int):
        self.items: dict[bytes, set[str | None]] = defaultdict(set)
        starts: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
        for item_id, tokens in items:
            for window in windows_of(tokens, size):
                self.items[b" ".join(window)].add(item_id)
                rarest = min(range(len(window)), key=lambda i: (counts[window[i]], window[i], i))
                starts[window[rarest]].add((rarest, len(window)))
        self.starts = dict(starts)
        self.items = dict(self.items)

    def search(self, tokens: list[bytes]) -> tuple[list[list[int]], set[str | None]]:
        """Merged [start, end) word spans of all windows that occur, and their items."""
        hits: set[tuple[int, int]] = set()
        items: set[str | None] = set()
        if not self.starts.keys().isdisjoint(tokens):
            for place, word in enumerate(tokens):
                for offset, length in self.starts.get(word, ()):
                    start = place - offset
                    if start < 0 or start + length > len(tokens):
                        continue
                    owners = self.items.get(b" ".join(tokens[start : start + length]))
                    if owners:
                        hits.add((start, start + length))
                        items |= owners
        return merged(hits), items


def merged(spans) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def benchmark_parts(benchmark: DataFrame, part_words: int):
    """The items in lists of about ``part_words`` words, one list in memory at a time."""
    part: list[tuple[str | None, list[bytes]]] = []
    size = 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").toLocalIterator():
        tokens = words(row.text.encode() if row.text else None)
        part.append((row.item_id, tokens))
        size += len(tokens)
        if size >= part_words:
            yield part
            part, size = [], 0
    yield part


def find_benchmark_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str] | None = None,
    window: int = WINDOW,
    part_words: int = PART_WORDS,
) -> DataFrame:
    """``row`` (the columns in ``keep``) and ``found``: ``n_words``, ``spans``, ``items``.

    ``spans`` are merged [start, end) word ranges covered by benchmark windows;
    ``items`` are the distinct ids of the items they come from. Null and empty
    texts have no words and no hits. Items without words match nothing. Words of
    an item with a null id count as hits, but the item can't be listed. Repeated
    documents and items give the same answer for each copy.
    """
    kept = [F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)]
    state = docs.select(F.struct(*kept).alias("row"), "text")
    parts = benchmark_parts(benchmark, part_words)
    part = next(parts)
    while part is not None:
        following = next(parts, None)
        counts = word_counts(docs, frozenset(w for _, tokens in part for w in tokens))
        index = WindowIndex(part, counts, window)

        def search(texts, index=index):
            for text in texts:
                tokens = words(text)
                spans, items = index.search(tokens)
                yield len(tokens), spans, sorted(i for i in items if i is not None)

        carried = [c for c in state.columns if c != "text" or following is not None]
        done = map_texts(state, _FOUND, search, carried)
        found = _joined("row.found", "found") if "found" in carried else F.col("found")
        state = done.select(*[f"row.{c}" for c in carried if c != "found"], found.alias("found"))
        state = state if following is None else saved(state)
        part = following
    return state


def _joined(a: str, b: str):
    """Two parts' findings about the same document as one."""
    by_start = F.array_sort(F.concat(f"{a}.spans", f"{b}.spans"))
    step = lambda done, span: F.when(
        (F.size(done) > 0) & (span[0] <= F.element_at(done, -1)[1]),
        F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.array(F.element_at(done, -1)[0], F.greatest(F.element_at(done, -1)[1], span[1]))),
        ),
    ).otherwise(F.concat(done, F.array(span)))
    return F.struct(
        F.col(f"{a}.n_words").alias("n_words"),
        F.aggregate(by_start, F.array().cast("array<array<bigint>>"), step).alias("spans"),
        F.array_sort(F.array_union(f"{a}.items", f"{b}.items")).alias("items"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: words, words inside benchmark windows, and the items hit."""
    found = find_benchmark_windows(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), ["doc_id"])
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(
        "row.doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs."""
    return find_benchmark_windows(docs, benchmark).where("size(found.spans) = 0").select("row.*")
