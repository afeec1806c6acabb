"""Licence scans through a positional index of rare words.

Licence texts are indexed by their rarest words and where these stand. A
document's hits on those words, each less its place in the licence text, say
where a copy of that text would begin; hits of two words that agree on a
beginning are candidates, and the licence's key phrase must stand there. All of
it is Spark expressions on one row, so a scan has no join and no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from lodestar.llm.corpus import ascii_lower, let

NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence text or a part of it, in lower-case words; ``key`` is the phrase in it that must be there."""

    label: str
    text: str
    key: str


#: Short mentions that must be found word for word wherever they stand.
PHRASES = (
    Template("mit", "under the mit license", "under the mit license"),
    Template("apache-2", "apache license version 2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
)
#: Characteristic sentences of well-known licences, as published with them.
TEXTS = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files", "hereby granted free of charge to any person obtaining a copy"),
    Template("apache-2", "you may not use this file except in compliance with the license", "use this file except in compliance"),
    Template("gpl-2", "gnu general public license version 2", "gnu general public license version 2"),
    Template("gpl-3", "gnu general public license version 3", "gnu general public license version 3"),
    Template("gpl", "under the terms of the gnu general public license as published by the free software foundation",
             "gnu general public license as published by"),
    Template("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "terms of the mozilla public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                    "is hereby granted", "for any purpose with or without fee is hereby granted"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software released into the public domain"),
    Template("cc-by", "creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
)


def rare_words(templates: tuple[Template, ...], n: int = 2) -> dict[Template, list[tuple[str, int]]]:
    """For each template its ``n`` words of the highest inverse document frequency, and their places in it.

    Frequencies are counted over the templates. Words that a template has twice
    are passed over, because their place would not be certain; longer words win ties.
    """
    frequency = Counter(w for t in templates for w in set(t.text.split()))
    index = {}
    for t in templates:
        words = t.text.split()
        once = [w for w in words if words.count(w) == 1]
        once.sort(key=lambda w: (-math.log(len(templates) / frequency[w]), -len(w), w))
        index[t] = [(w, words.index(w)) for w in once[:n]]
    return index


def _stands_at(words: Column, start: Column, phrase: list[str]) -> Column:
    """Whether ``phrase`` stands in ``words`` from the 0-based ``start`` on."""
    wanted = F.array(*map(F.lit, phrase))
    return F.when(start < 0, F.lit(False)).otherwise(F.slice(words, start + 1, F.lit(len(phrase))) == wanted)


def _starts(words: Column, hits: Column, template: Template, index: list[tuple[str, int]]) -> Column:
    """Where copies of ``template`` begin: rare words agree on the place, and the key phrase is there."""
    def begins(word: str, place: int) -> Column:
        return F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["at"] - place)

    text, key = template.text.split(), template.key.split()
    shift = next(i for i in range(len(text)) if text[i:i + len(key)] == key)
    return F.filter(reduce(F.array_intersect, [begins(*x) for x in index]),
                    lambda start: _stands_at(words, start + shift, key))


def _likeness(words: Column, starts: Column, template: Template) -> Column:
    """The largest share of the template's words that stand at their places in one copy."""
    text = template.text.split()

    def share(start: Column) -> Column:
        same = [F.coalesce(F.get(words, start + i) == word, F.lit(False)).cast("int") for i, word in enumerate(text)]
        return reduce(lambda a, b: a + b, same) / len(text)

    return F.array_max(F.transform(starts, share))


def _copies(words: Column, templates: tuple[Template, ...], n_exact: int) -> Column:
    """An array of the templates found: label, whether it is one of the first ``n_exact``, starts and likeness."""
    index = rare_words(templates)
    vocabulary = sorted({word for places in index.values() for word, _ in places})

    def found(hits: Column) -> Column:
        each = [let(_starts(words, hits, t, index[t]), lambda starts: F.struct(
            F.lit(t.label).alias("label"), F.lit(k < n_exact).alias("exact"), starts.alias("starts"),
            _likeness(words, starts, t).alias("likeness"))) for k, t in enumerate(templates)]
        return F.filter(F.array(*each), lambda copy: F.size(copy["starts"]) > 0)

    hits = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                    lambda hit: hit["word"].isin(vocabulary))
    return F.when(F.arrays_overlap(words, F.array(*map(F.lit, vocabulary))), let(hits, found))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with the licence phrases and texts found in it, in place of columns of the added names.

    Text is taken as words of ASCII letters and digits and non-ASCII
    characters, without ASCII case. ``n_words`` and ``n_base`` (places of
    ``PHRASES``) are long; ``first_word`` and ``last_word`` are the smallest and
    largest 0-based start of those places, else null; ``base_labels`` and
    ``labels`` (with those of ``TEXTS``) are sorted, distinct and
    comma-separated; ``score`` is the likeness of the best copy, 0 without any.
    A null or empty text has no words and empty labels. Every row is scanned by
    itself.
    """
    text = ascii_lower(F.coalesce("text", F.lit("")))
    words = F.filter(F.split(text, NOT_IN_WORDS), lambda w: w != "")

    def summary(scan: Column) -> Column:
        copies = F.coalesce(scan["copies"], F.array())
        exact = F.filter(copies, lambda c: c["exact"])
        places = F.flatten(F.transform(exact, lambda c: c["starts"]))

        def labels(found: Column) -> Column:
            return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda c: c["label"]))), ",")

        return F.struct(scan["n_words"].cast("long").alias("n_words"), F.size(places).cast("long").alias("n_base"),
                        F.array_min(places).cast("long").alias("first_word"),
                        F.array_max(places).cast("long").alias("last_word"),
                        labels(exact).alias("base_labels"), labels(copies).alias("labels"),
                        F.coalesce(F.array_max(F.transform(copies, lambda c: c["likeness"])), F.lit(0.0)).alias("score"))

    scanned = let(words, lambda w: F.struct(F.size(w).alias("n_words"),
                                            _copies(w, PHRASES + TEXTS, len(PHRASES)).alias("copies")))
    added = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    return (docs.drop(*added).withColumn("_scan", let(scanned, summary))
            .select("*", *[F.col(f"_scan.{c}").alias(c) for c in added]).drop("_scan"))
