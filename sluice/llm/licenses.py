"""Licence detection with a positional index of rare words.

Known licence notices are templates.  The index holds every word of every
template with its places, rarest first; how rare a word is is counted over all
documents.  A document looks up the rarest licence words that it holds itself:
a template comes into question if all words of its mandatory phrase are there,
and the phrase is verified wherever its rarest word stands.  The document's
rarest words of the whole template then tell how much of the notice is quoted.

A second, simpler rule reports every place where a licence's name stands.
All of it runs as SQL expressions on whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import let
from sluice.session import load_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GAPS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"

# Names of licences, and the label that each stands for.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Openings of public licence texts and notices: label, opening, mandatory phrase.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("mit", "released under the mit license", "the mit license"),
    ("apache", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "terms of the gnu general public license"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "distribute this software for any purpose with or without fee"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software released into the public domain"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
]
ANCHORS = 4  # rarest words of a template that a document holds, looked for around the phrase
SLACK = 2  # words by which places may differ, as after a small edit


def words_of(text: Column) -> Column:
    """The text's words: A-Z in lower case; runs of ASCII letters and digits and of all non-ASCII characters."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), GAPS), lambda word: word != "")


def template_words() -> list[str]:
    return sorted({word for _, opening, _ in TEMPLATES for word in opening.split()})


def document_frequencies(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """In how many documents each word of the templates stands; at most one number per such word is collected."""
    known = template_words()
    held = docs.select(F.explode(F.array_distinct(F.filter(words_of(F.col(text)), lambda word: word.isin(known)))).alias("word"))
    return {row["word"]: row["count"] for row in held.groupBy("word").count().collect()}


def positional_index(frequencies: dict[str, int]) -> Column:
    """All templates as an array of structs.

    ``entries`` are the template's words with their places, ``needed`` those of
    the mandatory ``phrase``, both rarest first.
    """

    def listed(words: list[str], places: range) -> Column:
        rarest = sorted(places, key=lambda place: (frequencies.get(words[place], 0), words[place], place))
        return F.array(*(F.struct(F.lit(words[place]).alias("word"), F.lit(place).alias("place")) for place in rarest))

    templates = []
    for label, opening, phrase in TEMPLATES:
        words, size = opening.split(), len(phrase.split())
        first = next(at for at in range(len(words)) if words[at: at + size] == phrase.split())
        templates.append(F.struct(
            F.lit(label).alias("label"), F.lit(first).alias("first"), F.array(*map(F.lit, phrase.split())).alias("phrase"),
            listed(words, range(first, first + size)).alias("needed"), listed(words, range(len(words))).alias("entries")))
    return F.array(*templates)


def scan(docs: DataFrame, text: str = "text") -> Column:
    """An expression on ``docs``: what licences its text names or quotes, as one struct.

    ``places`` are the words, counted from 0, where a licence name begins, with
    its label; ``notices`` are found templates with label, first word and, of
    their rarest words in the text, the share in place.  A null text has no words.
    """
    templates = positional_index(document_frequencies(docs, text))
    looked_up = sorted({*template_words(), *(name.split()[0] for name in NAMES)})

    def named(words: Column, places: Column) -> Column:
        def of(name: list[str], label: str) -> Column:
            phrase = F.array(*map(F.lit, name))
            begins = F.filter(places, lambda one: (one["word"] == name[0]) & (F.slice(words, one["at"] + 1, len(name)) == phrase))
            return F.transform(begins, lambda one: F.struct(one["at"].alias("at"), F.lit(label).alias("label")))

        return F.array_sort(F.concat(*(of(name.split(), label) for name, label in NAMES.items())))

    def quoted(words: Column, places: Column, held: Column) -> Column:
        """Every place where a template's mandatory phrase stands."""

        def in_place(start: Column, entry: Column) -> Column:
            first = F.greatest(start + entry["place"] - SLACK, F.lit(0))
            return F.array_contains(F.slice(words, first + 1, F.greatest(start + entry["place"] + SLACK + 1 - first, F.lit(0))), entry["word"])

        def notices(template: Column) -> Column:
            rarest = template["needed"][0]
            before = rarest["place"] - template["first"]
            begins = F.filter(places, lambda one: (one["word"] == rarest["word"]) & (one["at"] >= before) & (
                F.slice(words, F.greatest(one["at"] - before, F.lit(0)) + 1, F.size(template["phrase"])) == template["phrase"]))
            own = F.slice(F.filter(template["entries"], lambda entry: F.array_contains(held, entry["word"])), 1, ANCHORS)
            return F.transform(begins, lambda one: let(one["at"] - rarest["place"], lambda start: F.struct(
                template["label"].alias("label"), start.alias("start"),
                (F.size(F.filter(own, lambda entry: in_place(start, entry))) / F.size(own)).alias("share"))))

        possible = F.filter(templates, lambda template: F.forall(template["needed"], lambda entry: F.array_contains(held, entry["word"])))
        return F.flatten(F.transform(possible, notices))

    def found(words: Column) -> Column:
        marked = F.transform(words, lambda word, at: F.when(word.isin(looked_up), F.struct(word.alias("word"), at.alias("at"))))
        return let(F.filter(marked, lambda one: one.isNotNull()), lambda places: F.struct(
            F.size(words).cast("long").alias("n_words"), named(words, places).alias("places"),
            let(F.array_distinct(F.transform(places, lambda one: one["word"])), lambda held: quoted(words, places, held)).alias("notices")))

    return let(words_of(F.col(text)), found)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of every document: named ones with their places, and all labels with a score."""
    docs = load_table(spark, tables_dir, "documents")
    scanned = docs.select("doc_id", scan(docs).alias("found")).select("doc_id", "found.*")
    named = F.transform("places", lambda one: one["label"])
    noticed = F.transform("notices", lambda one: one["label"])

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    ats = F.transform("places", lambda one: one["at"].cast("long"))
    shares = F.transform("notices", lambda one: one["share"].cast("double"))
    return scanned.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(ats).alias("first_word"), F.array_max(ats).alias("last_word"),
        listed(named).alias("base_labels"), listed(F.concat(named, noticed)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max(shares), F.lit(0.0))).alias("score"))
