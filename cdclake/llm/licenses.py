"""License notices in documents: exact phrases and a set-similarity join.

``phrase_matches`` finds where a license's name stands word for word.
``similar_notices`` joins every block of a few lines with templates of common
notices and returns each pair in which the block holds at least ``THRESHOLD`` of the
template's distinct words.  Words are ordered by how rare they are in the whole
corpus; a block can only reach the threshold if it holds one of a template's
rarest words, is long enough, and has enough words left after the first shared
one.  Licenses that differ in one word are told apart by that word.  All of it is DataFrame functions.

A NULL or empty text has no words and no notices.  Equal texts are compared once.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.85

#: Names that count wherever their words stand consecutively, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: What Creative Commons adds to "Attribution", short and long.
_CONDITIONS = {"sa": "sharealike", "nc": "noncommercial", "nd": "noderivatives"}
_CREATIVE_COMMONS = tuple(
    (f"cc-by{''.join('-' + c for c in own)}", f"Licensed under {name} {' '.join(words[c] for c in own)} 4.0", " ".join(words[c] for c in own),
     " ".join(words[c] for c in _CONDITIONS if c not in own))
    for own in ((), ("sa",), ("nc",), ("nd",), ("nc", "sa"), ("nc", "nd"))
    for name, words in (("CC BY", {c: c for c in _CONDITIONS}), ("Creative Commons Attribution", _CONDITIONS)))

#: The opening or the key sentence of common notices; words that must be there, and words that show another license.
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0", "apache", ""),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "gnu general", "lesser affero"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "gnu general", "lesser affero"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License", "lesser", ""),
    ("agpl", "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License", "affero", ""),
    ("mit", "Released under the MIT License", "mit license", ""),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "", ""),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "", ""),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "", ""),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla", ""),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "eclipse", ""),
    ("cc0", "The person who associated a work with this deed has dedicated the work to the public domain", "", ""),
    ("unlicense", "This is free and unencumbered software released into the public domain", "", ""),
    *_CREATIVE_COMMONS,
)
#: Notices are often wrapped: this many lines are read as one block.
BLOCK_LINES = 3

#: Everything between words; what is beyond ASCII belongs to words.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def template_words(text: str) -> list[str]:
    return sorted(set(re.findall("[0-9a-z]+", text.lower())))


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"{WORD}+")), F.lit(0)).cast("long")


def phrase_matches(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` (array) of the exact phrases."""
    spellings = "|".join(f"{GAP}+".join(phrase.split()) for phrase in PHRASES)
    pattern = f"(?i)(?<!{WORD})(?:{spellings})(?!{WORD})"
    found = docs.withColumn("n_words", count_words(F.col("text"))).withColumn(
        "__phrases", F.coalesce(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.array().cast("array<string>")))
    label, any_ = F.lit(None).cast("string"), F.size("__phrases") > 0
    named = lambda m: F.lower(F.regexp_replace(m, f"{GAP}+", " "))

    def labelled(match: Column) -> Column:
        out = label
        for phrase, name in PHRASES.items():
            out = F.when(named(match) == phrase, name).otherwise(out)
        return out

    around = F.split("text", pattern, -1)
    last_size = F.size(F.split(named(F.element_at("__phrases", -1)), " "))
    return found.withColumns({
        "n_base": F.size("__phrases").cast("long"),
        "first_word": F.when(any_, count_words(F.element_at(around, 1))),
        "last_word": F.when(any_, F.col("n_words") - last_size - count_words(F.element_at(around, -1))),
        "base_labels": F.array_sort(F.array_distinct(F.transform("__phrases", labelled))),
    }).drop("__phrases")


def _blocks(texts: DataFrame, rare: Column) -> DataFrame:
    """``key, words``: the distinct words of each block of lines around a line with one of the words ``rare``."""
    lines = texts.select("key", F.transform(F.split(F.lower("text"), "\n"), lambda line: F.split(line, f"{GAP}+")).alias("lines"))
    places = F.filter(F.sequence(F.lit(1), F.size("lines")), lambda i: F.arrays_overlap(F.element_at("lines", i), rare))
    starts = F.array_distinct(F.flatten(F.transform(places, lambda i: F.sequence(F.greatest(i - BLOCK_LINES + 1, F.lit(1)), i))))
    blocks = F.transform(starts, lambda i: F.array_distinct(F.flatten(F.slice("lines", i, F.lit(BLOCK_LINES)))))
    return lines.select("key", F.explode(blocks).alias("words"))


def word_ranks(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """Ranks of ``words`` from the rarest on, by how often they occur in all of ``docs``."""
    spread = docs.select(F.explode(F.split(F.lower("text"), f"{GAP}+")).alias("word"))
    counts = {r.word: r["count"] for r in spread.where(F.col("word").isin(words)).groupBy("word").count().collect()}
    return {word: k for k, word in enumerate(sorted(words, key=lambda w: (counts.get(w, 0), w)))}


def can_reach(known: Column, word: Column, need: Column) -> Column:
    """Whether a block that first shares ``word`` with a template can share ``need`` words.

    ``known`` holds the block's words that any template has, from the rarest on;
    what stands before ``word`` there is not in the template.
    """
    return F.size(known) - F.array_position(known, word) + 1 >= need


def similar_notices(docs: DataFrame, threshold: float = THRESHOLD, templates: tuple[tuple[str, str, str, str], ...] = TEMPLATES) -> DataFrame:
    """``key, labels, score`` for each distinct text with a similar notice; ``key`` is ``text_key()``.

    ``score`` is the largest share of a template's words found in one block of lines.
    """
    sets = [(label, template_words(text), must.split(), never.split()) for label, text, must, never in templates]
    ranks = word_ranks(docs, sorted({w for _, words, _, _ in sets for w in words}))
    index = []
    for number, (label, words, must, never) in enumerate(sets):
        ordered, need = sorted(words, key=ranks.get), math.ceil(threshold * len(words) - 1e-9)
        index += [(word, number, label, ordered, need, place, must, never) for place, word in enumerate(ordered[:len(ordered) - need + 1])]
    # the index holds a few words of each template, so it is as small as the template list
    prefixes = F.broadcast(docs.sparkSession.createDataFrame(
        index, "word string, template int, label string, ordered array<string>, need int, place int, must array<string>, never array<string>"))
    words_of = lambda words: F.array(*[F.lit(w) for w in words])
    rare = words_of(sorted({row[0] for row in index}))
    candidates = _blocks(docs.select(text_key().alias("key"), "text"), rare).distinct()
    candidates = candidates.withColumn("known", F.array_intersect(words_of(sorted(ranks, key=ranks.get)), "words"))
    shared = candidates.withColumn("word", F.explode(F.array_intersect("known", rare))).join(prefixes, "word")
    shared = shared.where((F.size("words") >= F.col("need")) & can_reach(F.col("known"), F.col("word"), F.col("need")))
    # a pair is kept at its first shared word only; words before it in the template are then known to be missing
    first = ~F.arrays_overlap(F.expr("slice(ordered, 1, place)"), "words") | (F.col("place") == 0)
    fits = (F.size(F.array_except("must", "words")) == 0) & ~F.arrays_overlap("never", "words")
    found = shared.where(first & fits).withColumn("score", F.size(F.array_intersect("ordered", "words")) / F.size("ordered"))
    return found.where(F.col("score") >= threshold).groupBy("key").agg(F.array_sort(F.collect_set("label")).alias("labels"), F.max("score").alias("score"))


def text_key() -> Column:
    """Stands for a whole text in joins."""
    return F.md5(F.col("text").cast("binary"))


def scan_licenses(docs: DataFrame, keep: list[str], threshold: float = THRESHOLD) -> DataFrame:
    """The columns ``keep`` of ``docs`` with the phrase columns, ``labels`` (of both ways) and ``score``.

    A phrase found word for word scores 1.
    """
    base = phrase_matches(docs.select(*keep, *(["text"] if "text" not in keep else []))).withColumn("__key", text_key())
    notices = similar_notices(docs, threshold).select(F.col("key").alias("__key"), F.col("labels").alias("__labels"), F.col("score").alias("__score"))
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels"]
    none = F.array().cast("array<string>")
    return base.select("__key", *keep, *names).join(notices, "__key", "left").select(
        *keep, *names, F.array_sort(F.array_union("base_labels", F.coalesce("__labels", none))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("__score", F.lit(0.0))).alias("score"))
