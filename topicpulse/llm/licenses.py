"""Find license notices by an exact set-similarity join of text blocks and templates.

A text is cut into overlapping blocks of words. A block matches a template if it
holds at least the wanted share of the template's distinct words, and all of those
that tell it from similar notices. The words of all templates are ordered by how many documents have them, rarest first. Then

- a matching block has at least one word of the template's prefix, the first words
  that can't all be missing (prefix filter);
- it has at least as many template words as are needed (length filter);
- after the first word in common, enough words follow on both sides (position
  filter);

and what remains is compared in full. Templates that are phrases have to occur word
for word, so for these every place is looked up in the matching blocks.

Each text is joined with the templates where it is read; nothing is shuffled, and
only built-in column functions run.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.llm.frames import read

STRIDE = 64
_SEPARATORS = r"[\x00-/:-`{-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    share: float = 0.8
    phrase: bool = False
    telling: tuple[str, ...] = ()  # words without which it is another notice

    @property
    def words(self) -> list[str]:
        return re.findall("[0-9a-z]+", self.text.lower())


PHRASES = [
    Template("gpl", "gnu general public license", 1.0, True),
    Template("apache", "apache license", 1.0, True),
    Template("cc-by", "cc by", 1.0, True),
    Template("mit", "mit license", 1.0, True),
]
#: Opening words of well-known notices.
NOTICES = [
    Template("agpl", "under the terms of the GNU Affero General Public License", telling=("affero",)),
    Template("lgpl", "under the terms of the GNU Lesser General Public License", telling=("lesser",)),
    Template("mpl", "subject to the terms of the Mozilla Public License", telling=("mozilla",)),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    Template("mit-notice", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose", telling=("purpose",)),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
    Template("cc-attribution", "licensed under a Creative Commons Attribution License", telling=("attribution",)),
    Template("eclipse", "available under the terms of the Eclipse Public License", telling=("eclipse",)),
]


def words_of(text: Column) -> Column:
    """Lower-cased words, A to Z only being lower-cased; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def _texts(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def template_words(docs: DataFrame, templates: list[Template]) -> list[str]:
    """All words of the templates, those in the fewest documents first."""
    words = sorted({w for t in templates for w in t.words})
    found = docs.select(F.explode(F.array_intersect(_texts(words), words_of(F.col("text")))).alias("word"))
    counts = {r.word: r["count"] for r in found.groupBy("word").count().collect()}  # a row a template word at most
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def license_notices(docs: DataFrame, templates: list[Template] | None = None) -> DataFrame:
    """``row`` (all columns of ``docs``), ``n_words`` and ``matches``.

    Each match has the template's ``label``, whether it is a ``phrase``, its
    ``start`` and ``end`` in words from 0, and the ``share`` of the template's words
    found. A notice's place is that of the block it was found in, so it may be
    reported by two neighbouring blocks; phrases have their exact places, each once.
    Null and empty texts have no words and no matches.
    """
    templates = PHRASES + NOTICES if templates is None else templates
    order = template_words(docs, templates)
    rank = {w: i for i, w in enumerate(order)}
    longest = max(len(t.words) for t in templates)
    prefixes: set[str] = set()
    compared = []
    for t in templates:
        tokens = sorted(set(t.words), key=rank.get)
        needed = math.ceil(t.share * len(tokens))
        prefix = len(tokens) - needed + 1
        prefixes.update(tokens[:prefix])
        values = {"label": t.label, "phrase": t.phrase, "needed": needed, "prefix": prefix, "size": len(tokens)}
        arrays = {"tokens": _texts(tokens), "words": _texts(t.words), "telling": _texts(list(t.telling)).cast("array<string>")}
        compared.append(F.struct(*[F.lit(v).alias(k) for k, v in values.items()], *[v.alias(k) for k, v in arrays.items()]))

    texts = docs.select(F.struct("*").alias("row"), words_of(F.col("text")).alias("words"))
    texts = texts.withColumn("n_words", F.size("words").cast("long"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(STRIDE))
    has_prefix = F.arrays_overlap("words", _texts(sorted(prefixes)))

    def block(start: Column) -> Column:
        words = F.slice("words", start + 1, STRIDE + longest - 1)
        return F.struct(start.alias("start"), F.array_intersect(_texts(order), words).alias("known"))

    blocks = texts.withColumn("blocks", F.when(has_prefix, F.filter(F.transform(starts, block), lambda b: F.size(b["known"]) > 0)))

    def candidates(b: Column) -> Column:
        def similar(t: Column) -> Column:
            common = F.array_intersect(t["tokens"], b["known"])
            at = F.array_position(t["tokens"], F.get(common, F.lit(0)))
            there = F.array_position(b["known"], F.get(common, F.lit(0)))
            follow = 1 + F.least(t["size"] - at, F.size(b["known"]) - there)
            return (
                (F.size(b["known"]) >= t["needed"])
                & F.arrays_overlap(F.slice(t["tokens"], F.lit(1), t["prefix"]), b["known"])
                & (follow >= t["needed"])
                & (F.size(common) >= t["needed"])
                & (F.size(F.array_except(t["telling"], b["known"])) == 0)
            )

        def place(t: Column) -> Column:
            share = F.size(F.array_intersect(t["tokens"], b["known"])) / t["size"]
            whole = F.array(F.struct(b["start"].alias("start"), F.least(b["start"] + STRIDE + longest - 1, F.size("words")).alias("end")))
            phrase = F.transform(
                F.filter(
                    F.sequence(b["start"], b["start"] + STRIDE - 1),
                    lambda i: F.slice("words", i + 1, F.size(t["words"])) == t["words"],
                ),
                lambda i: F.struct(i.alias("start"), (i + F.size(t["words"])).alias("end")),
            )
            return F.transform(
                F.when(t["phrase"], phrase).otherwise(whole),
                lambda p: F.struct(
                    t["label"].alias("label"), t["phrase"].alias("phrase"), p["start"].alias("start"), p["end"].alias("end"), share.alias("share")
                ),
            )

        return F.flatten(F.transform(F.filter(F.array(*compared), similar), place))

    matches = F.flatten(F.transform("blocks", candidates))
    none = F.array().cast("array<struct<label:string,phrase:boolean,start:int,end:int,share:double>>")
    return blocks.select("row", "n_words", F.coalesce(matches, none).alias("matches"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, license phrases and license labels of every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = license_notices(docs).select(
        "row.doc_id", "n_words", "matches", F.filter("matches", lambda m: m["phrase"]).alias("phrases")
    )
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(f"{column}.label")), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"),
        F.array_max("phrases.start").cast("long").alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.share"), F.lit(0.0)).alias("score"),
    )
