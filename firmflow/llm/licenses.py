"""Find license notices by diagonal voting.

Every ``GRAM`` consecutive words of a document are hashed and joined with the
same grams of the notice templates. A match votes for the diagonal it lies on
(position in the document minus position in the template). A diagonal with all
votes of a template is a literal occurrence. Longer notices are often edited:
their diagonals within ``NEAR`` words of each other are merged, and enough
places of the template together still name the license. Every vote is compared
word by word, and a place counts once, however often a document repeats it.

Everything stays in column expressions. The template table is part of the
code, so broadcasting it is safe at any corpus size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 3
NEAR = 5
LEAST_SHARE = 0.6
#: Short phrases that name a license wherever they stand literally.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
#: Opening words of license texts and notices, found also when edited. At most 60 words each, one bit per place.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "gpl": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by-sa": "this work is licensed under a creative commons attribution sharealike license",
    "apache-2": "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "zlib": "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
}


def license_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case (null: none)."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    plain = F.translate(F.coalesce(text, F.lit("")), upper, lower)
    return F.regexp_extract_all(plain, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def _grams(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per word position with the hash of the ``GRAM`` words from there."""
    placed = rows.select(*columns, "words", F.posexplode("words").alias("at", "word"))
    rest = [F.get("words", F.col("at") + k) for k in range(1, GRAM)]
    return placed.where(F.col("at") <= F.size("words") - GRAM).withColumn("gram", F.xxhash64("word", *rest))


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places of notices: ``id``, ``label``, ``literal`` (a phrase, word for word), ``start`` and ``share`` of the template found.

    Rows that repeat an id, null included, count as one document.
    """
    spark = docs.sparkSession
    known = [(label, text.split(), exact) for texts, exact in ((PHRASES, True), (NOTICES, False)) for label, text in texts.items()]
    templates = spark.createDataFrame(known, "label string, words array<string>, literal boolean")
    wanted = _grams(templates, "label", "literal").select("label", "literal", "gram", F.col("at").alias("template_at"), F.col("words").alias("template"))
    texts = docs.select(F.col(id_col).alias("id"), license_words(F.col(text_col)).alias("words"))
    same = F.slice("words", F.col("at") + 1, F.lit(GRAM)) == F.slice("template", F.col("template_at") + 1, F.lit(GRAM))
    votes = _grams(texts, "id").join(F.broadcast(wanted), "gram").where(same)
    votes = votes.select("id", "label", "literal", F.size("template").alias("long"), (F.col("at") - F.col("template_at")).alias("start"), F.expr("shiftleft(1L, template_at)").alias("place"))
    lines = votes.groupBy("id", "label", "literal", "long", "start").agg(F.bit_or("place").alias("places"))
    order = Window.partitionBy("id", "label", "literal").orderBy("start")
    apart = F.coalesce(F.col("literal") | (F.col("start") - F.lag("start").over(order) > NEAR), F.lit(True))
    merged = lines.withColumn("apart", apart.cast("int")).withColumn("place", F.sum("apart").over(order)).groupBy("id", "label", "literal", "long", "place")
    share = F.bit_count(F.bit_or("places")) / (F.col("long") - GRAM + 1)
    found = merged.agg(F.min("start").alias("start"), share.alias("share"))
    return found.where(F.when(F.col("literal"), F.col("share") == 1).otherwise(F.col("share") >= LEAST_SHARE)).drop("long", "place")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its license labels.

    ``n_base`` counts the literal phrases, ``first_word`` and ``last_word`` are
    the smallest and largest word position where one starts (from 0, else
    null), ``base_labels`` names their licenses and ``labels`` those of edited
    notices too, comma-joined. ``score`` is the largest share of a template
    that was found, 0 without any. Null and empty texts have no words.
    """
    names = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    literal = lambda c: F.when(F.col("literal"), F.col(c))
    found = find_notices(docs, id_col, text_col).groupBy("id").agg(
        F.sum(F.col("literal").cast("long")).alias("n_base"),
        F.min(literal("start")).cast("long").alias("first_word"),
        F.max(literal("start")).cast("long").alias("last_word"),
        names(literal("label")).alias("base_labels"),
        names(F.col("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    counted = docs.select(F.col(id_col).alias("doc"), F.size(license_words(F.col(text_col))).cast("long").alias("n_words"))
    filled = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    out = counted.join(found, F.col("doc").eqNullSafe(F.col("id")), "left").fillna(filled)
    return out.select(F.col("doc").alias(id_col), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
