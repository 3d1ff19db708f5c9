"""Licence statements found with a positional index of rare template words."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tirage.llm.corpus import corpus_table

# What stands between words, which are runs of ASCII letters, digits and anything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
MATCH = 0.8     # share of a template's word weight that must stand in place


@dataclass(frozen=True)
class Template:
    """A licence wording: its label, its words and the phrase it can't do without."""
    label: str
    text: str
    phrase: str
    base: bool = False


# Short names count wherever all of their words stand together.
NAMES = tuple(Template(label, text, text, base=True) for label, text in (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
))
# Opening sentences of common licences, which may differ in a few words.
WORDINGS = (
    Template("apache", "licensed under the apache license version 2 0 the license you may not use this file"
             " except in compliance with the license", "the apache license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"
             " provided that the following conditions are met", "in source and binary forms"),
    Template("cc-by-nc", "cc by nc 4 0", "cc by nc"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the"
             " gnu general public license", "gnu general public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without"
             " fee is hereby granted", "and or distribute this software"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"
             " and associated documentation files", "permission is hereby granted free of charge"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license",
             "mozilla public license"),
)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def _is_one_of(word: Column, known: list[str]) -> Column:
    """Whether an ASCII word is known, in either case."""
    return F.lower(word).isin(known) & (F.octet_length(word) == F.char_length(word))


def word_weights(docs: DataFrame, templates: tuple[Template, ...]) -> dict[str, float]:
    """Inverse document frequency of every template word over all of ``docs``."""
    known = sorted({w for t in templates for w in t.text.split()})
    present = F.array_distinct(F.transform(
        F.filter(_words(F.col("text")), lambda w: _is_one_of(w, known)), F.lower))
    # An inner explode would first filter by the array's size, and so split every text twice.
    counts = dict(docs.select(F.explode_outer(F.array_append(present, F.lit(""))).alias("word"))
                  .groupBy("word").count().collect())  # a row per template word at most
    total = counts.get("", 0)
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) + 1 for w in known}


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = NAMES + WORDINGS) -> DataFrame:
    """Licence statements in every row of ``docs``, over the whole text.

    Returns ``doc_id``, ``n_words`` and ``found``: an array of ``label``, ``base``,
    ``start`` (a word's place, from 0) and ``share``, the weight of the template's
    words that stand in their place. Only the rarest word of each template's key phrase is
    looked up; each place of it gives a start, at which the phrase must stand whole and
    the other words are compared by relative position.

    Null and empty texts have no words and an empty ``found``. Rows that repeat a
    ``doc_id`` keep a row each; other columns are ignored.
    """
    weights = word_weights(docs, templates)
    postings: dict[str, list[Column]] = {}
    forms = []
    for number, template in enumerate(templates):
        words = template.text.split()
        phrase = template.phrase.split()
        first = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
        # The phrase must stand whole, so no match is without its rarest word.
        offset = max(range(first, first + len(phrase)), key=lambda i: (weights[words[i]], -i))
        postings.setdefault(words[offset], []).append(F.struct(F.lit(number).alias("form"), F.lit(offset).alias("offset")))
        total = sum(weights[w] for w in words)
        forms.append(F.struct(
            F.lit(template.label).alias("label"), F.lit(template.base).alias("base"),
            F.array(*(F.struct(F.lit(i).alias("offset"), F.lit(w).alias("word"),
                               F.lit(weights[w] / total).alias("weight"),
                               F.lit(first <= i < first + len(phrase)).alias("needed"))
                      for i, w in enumerate(words))).alias("words")))
    index = F.create_map(*(x for w, places in postings.items() for x in (F.lit(w), F.array(*places))))
    forms = F.array(*forms)

    split = docs.select("doc_id", _words(F.col("text")).alias("words"))
    rare_places = F.array_compact(F.transform(
        "words", lambda w, i: F.when(_is_one_of(w, list(postings)), i)))
    looked_up = split.select("doc_id", "words", F.size("words").cast("long").alias("n_words"),
                             rare_places.alias("places"))
    starts = F.array_distinct(F.flatten(F.transform("places", lambda i: F.transform(
        index[F.lower(F.get("words", i))],
        lambda p: F.struct(p.form.alias("form"), (i - p.offset).alias("start"))))))

    def stands(candidate: Column, part: Column) -> Column:
        return F.coalesce(F.lower(F.get("words", candidate.start + part.offset)) == part.word, F.lit(False))

    def matched(candidate: Column) -> Column:
        return F.aggregate(F.get(forms, candidate.form).words, F.lit(0.0),
                           lambda sum_, p: sum_ + F.when(stands(candidate, p), p.weight).otherwise(0.0))

    def phrase_stands(candidate: Column) -> Column:
        return F.forall(F.get(forms, candidate.form).words, lambda p: ~p.needed | stands(candidate, p))

    found = F.filter(F.transform(F.filter(starts, phrase_stands), lambda c: F.struct(
        F.get(forms, c.form).label.alias("label"), F.get(forms, c.form).base.alias("base"),
        c.start.cast("long").alias("start"), F.least(F.round(matched(c), 9), F.lit(1.0)).alias("share"))),
        lambda x: x.share >= MATCH)
    return looked_up.select("doc_id", "n_words", found.alias("found"))


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and wordings of every document."""
    found = scan_licenses(corpus_table(spark, folder, "documents"))
    base = F.filter("found", lambda x: x.base)
    return found.select("doc_id", "n_words", "found", base.alias("base")).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"), F.array_max("base.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct("found.label")), ",").alias("labels"),
        F.coalesce(F.array_max("found.share"), F.lit(0.0)).alias("score"))
