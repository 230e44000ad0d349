"""Licence phrases in whole texts, found through a positional index of rare licence words.

Every phrase is a list of (offset, word) pairs. A first pass over the texts
keeps the positions of licence words only. Their inverse document frequencies
over the whole corpus then choose each phrase's rarest word; where that word
occurs, the phrase's other words are looked up at their relative positions,
and a place counts when all of them are there. A licence is found where all its
mandatory phrases are, so that families and versions with common wordings stay
apart.

Documents that share an id count as one document, null included: their places
are united. A null or empty text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curdflow.llm.shared import ascii_lower, cut, documents, raw_words
from curdflow.session import literal_rows

#: Phrases whose words stand one after another, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Licences and wordings that tell them apart: a licence is there if all phrases of one of its rows are.
LICENCES = [
    ("agpl", "affero general public license"),
    ("agpl-3.0", "affero general public license version 3"),
    ("agpl-3.0", "affero general public license as published by the free software foundation either version 3 of the license"),
    ("apache-2.0", "apache license version 2 0"),
    ("boost-1.0", "boost software license version 1 0"),
    ("boost-1.0", "free of charge to any person or organization obtaining a copy of the software"),
    ("bsd", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "redistribution and use in source and binary forms",
        "used to endorse or promote products derived from this software",
    ),
    ("cc-by-4.0", "cc by 4 0"),
    ("cc-by-4.0", "creative commons attribution 4 0 international"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("cc0", "cc0 1 0 universal"),
    ("epl-2.0", "eclipse public license v 2 0"),
    ("epl-2.0", "eclipse public license version 2 0"),
    ("gpl-2.0", "gnu general public license version 2"),
    ("gpl-2.0", "gnu general public license as published by the free software foundation either version 2 of the license"),
    ("gpl-3.0", "gnu general public license version 3"),
    ("gpl-3.0", "gnu general public license as published by the free software foundation either version 3 of the license"),
    ("isc", "distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "lesser general public license"),
    ("lgpl-2.1", "lesser general public license version 2 1"),
    ("lgpl-2.1", "lesser general public license as published by the free software foundation either version 2 1 of the license"),
    ("lgpl-3.0", "lesser general public license version 3"),
    ("lgpl-3.0", "lesser general public license as published by the free software foundation either version 3 of the license"),
    ("mit", "mit license"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "the above copyright notice and this permission notice shall be included in all copies",
    ),
    ("mpl", "mozilla public license"),
    ("mpl-2.0", "mozilla public license v 2 0"),
    ("mpl-2.0", "mozilla public license version 2 0"),
    ("spdx", "spdx license identifier"),
    ("unlicense", "free and unencumbered software released into the public domain"),
]

#: Words too common to look up; in the wordings of LICENCES any word may stand in their places.
COMMON = frozenset("a all and any as by either for in into is of or the this to used with without".split())

WORD_ROW = (
    T.StructType().add("phrase", "string").add("label", "string").add("at", "integer").add("word", "string").add("fixed", "integer")
)


def template_words(phrases: dict[str, str]) -> list[tuple[str, str, int, str, int]]:
    """(phrase, label, offset, word, number of fixed words) of every fixed word of the phrases; "*" is any word."""
    rows = []
    for phrase, label in phrases.items():
        fixed = [(at, word) for at, word in enumerate(phrase.split()) if word != "*"]
        rows += [(phrase, label, at, word, len(fixed)) for at, word in fixed]
    return rows


def telling_words(phrase: str) -> str:
    """The phrase with "*", which stands for any one word, in place of common words, unless it is an exact phrase."""
    return phrase if phrase in PHRASES else " ".join("*" if word in COMMON else word for word in phrase.split())


def licence_places(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Places where the phrases stand in (id, text): id, phrase, label, start (words from 0), rarity.

    rarity is the inverse document frequency of the phrase's rarest word,
    divided by the largest possible one.
    """
    templates = F.broadcast(
        literal_rows(docs.sparkSession, template_words(phrases), WORD_ROW)
    )
    vocabulary = sorted({word for _, _, _, word, _ in template_words(phrases)})
    postings = cut(
        docs.select("id", F.posexplode(raw_words(F.col("text"))).alias("position", "word"))
        .where(F.lower("word").isin(vocabulary))
        .withColumn("word", ascii_lower(F.col("word")))
        .where(F.col("word").isin(vocabulary))
        .distinct()
    )
    total = F.log1p(F.lit(docs.count()).cast("double"))
    rarity = postings.groupBy("word", "id").agg(F.lit(1)).groupBy("word").count()
    rarity = F.broadcast(rarity.select("word", (1 - F.log1p("count") / (total + 1e-9)).alias("rarity")))
    anchors = (
        templates.join(rarity, "word")
        .groupBy("phrase", "fixed")
        .agg(F.max(F.struct("rarity", "at", "word")).alias("rarest"), F.count(F.lit(1)).alias("known"))
        .where("known = fixed")
        .select("phrase", F.col("rarest.rarity").alias("rarity"), F.col("rarest.at").alias("anchor_at"), F.col("rarest.word").alias("word"))
    )
    starts = postings.join(F.broadcast(anchors), "word").select(
        "id", "phrase", "rarity", (F.col("position") - F.col("anchor_at")).alias("start")
    )
    wanted = starts.join(templates, "phrase").select(
        F.col("id").alias("own_id"), "phrase", "label", "fixed", "rarity", "start", "word",
        (F.col("start") + F.col("at")).alias("position"),
    )
    same = (
        F.col("own_id").eqNullSafe(F.col("id"))
        & (wanted["position"] == postings["position"])
        & (wanted["word"] == postings["word"])
    )
    return (
        wanted.join(postings, same)
        .groupBy("own_id", "phrase", "label", "fixed", "rarity", "start")
        .count()
        .where("count = fixed")
        .select(F.col("own_id").alias("id"), "phrase", "label", "start", "rarity")
    )


def found_licences(phrases: Column) -> Column:
    """The labels, repeats included, of the licences whose mandatory phrases are all in an array of phrases."""
    rows = [
        F.when(F.size(F.array_intersect(phrases, F.array(*map(F.lit, wanted)))) == len(wanted), F.lit(label))
        for label, *wordings in LICENCES
        for wanted in [{telling_words(wording) for wording in wordings}]
    ]
    return F.array_compact(F.array(*rows))


def licence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licence phrases: how many, where, their labels and a score.

    The score is the chance that at least one place is a licence, if each is one
    with a probability of its phrase's rarity.
    """
    docs = documents(spark, tables_dir).select(F.col("doc_id").alias("id"), "text")
    wordings = {telling_words(wording): label for label, *wordings in LICENCES for wording in wordings}
    places = licence_places(docs, wordings | PHRASES)
    base = F.col("phrase").isin(list(PHRASES))
    found = places.groupBy(F.col("id").alias("own_id")).agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        F.collect_set(F.when(base, F.col("label"))).alias("base_labels"),
        F.collect_set("phrase").alias("phrases"),
        (1 - F.exp(F.sum(F.log(F.greatest(1 - F.col("rarity"), F.lit(1e-6)))))).alias("score"),
    )

    def labels(names: Column) -> Column:
        return F.coalesce(F.array_join(F.array_sort(names), ","), F.lit(""))

    sizes = docs.select("id", F.size(raw_words(F.col("text"))).cast("long").alias("n_words"))
    return sizes.join(found, F.col("id").eqNullSafe(F.col("own_id")), "left").select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        labels(F.col("base_labels")).alias("base_labels"),
        labels(F.array_union("base_labels", found_licences(F.col("phrases")))).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
