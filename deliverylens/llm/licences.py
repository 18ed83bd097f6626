"""Licence notices in files, found through a positional index of their rarest words.

Everything runs as DataFrame functions; texts are never shuffled.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Wherever the words of such a phrase stand consecutively, the licence is named.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Well-known passages of licence texts and notices, with the phrases that must occur in the file.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ["permission is hereby granted free of charge"]),
    ("mit", "released under the mit license", ["mit license"]),
    ("apache", "licensed under the apache license version 2 0", ["apache license version 2 0"]),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", ["gnu general public license"]),
    ("gpl", "this work is licensed under the gnu general public license version 3", ["gnu general public license"]),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", ["gnu lesser general public license"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ["redistribution and use in source and binary forms"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ["with or without fee is hereby granted"]),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
    ("unlicense", "this is free and unencumbered software released into the public domain", ["free and unencumbered software"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("cc-by-sa", "licensed under cc by sa 4 0", ["cc by sa"]),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", ["creative commons attribution"]),
]

#: Rarest words of each template that are looked up, and the share that must agree on the template's place.
RARE_WORDS, LEAST_SHARE = 4, 0.6

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, lower-cased; none for null."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return F.filter(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def document_frequencies(words: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many rows each vocabulary word occurs; the result is as large as the vocabulary."""
    listed = F.array(*map(F.lit, vocabulary))
    found = words.select(F.explode(F.array_intersect("words", listed)).alias("word")).groupBy("word").count()
    return {r["word"]: r["count"] for r in found.collect()}


def _at(words: Column, start: Column, phrase: list[str]) -> Column:
    """Whether the phrase's words stand at a place; get() gives null beyond the text."""
    same = start >= 0
    for k, word in enumerate(phrase):
        same = same & F.coalesce(F.get(words, start + k) == word, F.lit(False))
    return same


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences named in ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of PHRASES), first_word and last_word
    (their smallest and largest start, null without one), base_labels, labels
    (those of TEMPLATES too; both sorted and comma-joined) and score: 1 where a
    base phrase stands, else the largest share of a template's rare words that
    agree on where it begins, or 0 without a label.

    The corpus itself tells which licence words are rare.  Each phrase is looked
    up by its rarest word, which every occurrence contains, so none is missed.
    """
    texts = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    phrases = {tuple(p.split()): label for p, label in PHRASES.items()}
    templates = [(label, re.findall(WORD, text), [re.findall(WORD, k) for k in keys]) for label, text, keys in TEMPLATES]
    everything = [*phrases, *(words for _, words, _ in templates)]
    vocabulary = sorted({w for words in everything for w in words})
    seen = document_frequencies(texts, vocabulary)

    def rare(words, n: int) -> list[int]:
        """Places of the n rarest different words of a phrase."""
        first = {w: k for k, w in reversed([*enumerate(words)])}
        return [first[w] for w in sorted(first, key=lambda w: (seen.get(w, 0), -len(w), w))[:n]]

    index = {w for p in phrases for w in [p[rare(p, 1)[0]]]}
    index |= {words[k] for _, words, _ in templates for k in rare(words, RARE_WORDS)}
    index |= {key[rare(key, 1)[0]] for _, _, keys in templates for key in keys}
    # Every place of an index word, as word and place; most files have few.
    hits = F.filter(
        F.transform("words", lambda w, k: F.when(w.isin(*sorted(index)), F.struct(w.alias("word"), k.alias("at")))),
        lambda h: h.isNotNull(),
    )
    found = texts.select("doc_id", "words", F.size("words").cast("long").alias("n_words"), hits.alias("hits"))

    def begin_by(word: str, k: int) -> Column:
        """Where a passage would begin whose k-th word is this one, for each of its places."""
        return F.transform(F.filter("hits", lambda h: h["word"] == word), lambda h: h["at"] - k)

    def starts(phrase) -> Column:
        """Places where a phrase begins, through the postings of its rarest word."""
        k = rare(phrase, 1)[0]
        return F.filter(begin_by(phrase[k], k), lambda s: _at(F.col("words"), s, phrase))

    def agreement(words) -> Column:
        """Largest share of a template's rare words that agree on where it begins."""
        places = rare(words, RARE_WORDS)
        begins = [begin_by(words[k], k) for k in places]
        votes = F.transform(
            F.array_distinct(F.flatten(F.array(*begins))),
            lambda s: sum((F.array_contains(b, s).cast("int") for b in begins), F.lit(0)),
        )
        return F.coalesce(F.array_max(votes), F.lit(0)) / len(places)

    base = found.select(
        "doc_id", "words", "n_words", "hits",
        *(F.when(F.size("hits") > 0, starts(p)).otherwise(F.array().cast("array<int>")).alias(f"base_{k}") for k, p in enumerate(phrases)),
        *(
            F.when(reduce(and_, (F.size(starts(k)) > 0 for k in keys), F.size("hits") > 0) & (agreement(words) >= LEAST_SHARE), agreement(words)).otherwise(0.0).alias(f"template_{n}")
            for n, (_, words, keys) in enumerate(templates)
        ),
    )
    places = F.flatten(F.array(*(f"base_{k}" for k in range(len(phrases)))))
    base_labels = F.array_compact(F.array(*(F.when(F.size(f"base_{k}") > 0, label) for k, label in enumerate(phrases.values()))))
    more_labels = F.array_compact(F.array(*(F.when(F.col(f"template_{k}") > 0, t[0]) for k, t in enumerate(templates))))
    best = F.greatest(*(F.col(f"template_{k}") for k in range(len(templates))))
    return base.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base_labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, more_labels)), ",").alias("labels"),
        F.when(F.size(places) > 0, F.lit(1.0)).otherwise(best).alias("score"),
    )
