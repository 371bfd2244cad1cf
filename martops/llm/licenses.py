"""Find licence phrases and notices in documents, also ones with small edits.

All runs of three words of a text are joined to the places where the same words
stand in a template. A text that quotes a template from its word ``d`` on has hits
on diagonal ``d`` (place in the text less place in the template), so hits are
counted by diagonal. Words put in or left out move the rest of a quotation to a
diagonal close by; neighbouring diagonals are therefore merged into one span.
Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martops.session import read_table, stored

#: Phrases that name a licence wherever their words follow each other.
PHRASES = [
    ("mit", "under the MIT License"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
]
#: Notices that licences ask to keep or to put on a work, as their publishers word them.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
]
#: Share of a notice's word runs that a quotation must have.
QUOTED = 0.7
#: Most words by which an edit moves the rest of a quotation.
SHIFT = 8
_RUN = 3


def words(text: Column) -> Column:
    """Lower-case words: runs of letters, digits and everything beyond ASCII.

    ``lower`` also folds letters beyond ASCII. They stay inside their words, and
    none turns into an ASCII letter but the Kelvin sign, a ``k``.
    """
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _runs(found: Column) -> Column:
    """A hash for every run of three words, in order."""
    last = F.size(found) - _RUN
    at = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(_RUN)]))


def _templates(spark: SparkSession) -> DataFrame:
    """Every run of words of every template: a few hundred rows."""
    rows = [F.struct(F.lit(i).alias("template"), F.lit(text).alias("text")) for i, (_, text) in enumerate(PHRASES + NOTICES)]
    texts = spark.range(1).select(F.inline(F.array(*rows))).select("template", words(F.col("text")).alias("own"))
    runs = texts.select("template", "own", F.posexplode(_runs(F.col("own"))).alias("place", "run"))
    return runs.select("template", "place", "run", F.slice("own", F.col("place") + 1, _RUN).alias("run_words"))


def _known(values: list) -> Column:
    """The value of the row's template."""
    return F.get(F.array(*[F.lit(v) for v in values]), F.col("template"))


def template_hits(documents: DataFrame) -> DataFrame:
    """Words that documents share with templates: row, doc_id, n_words, at, template, place.

    A document without any still has one row, with null template. Equal hashes
    count only where the words are equal too.
    """
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("found"))
    runs = texts.select("row", "doc_id", "found", _runs(F.col("found")).alias("runs"))
    runs = runs.select("row", "doc_id", "found", F.posexplode_outer("runs").alias("at", "run"))
    hits = runs.join(F.broadcast(_templates(documents.sparkSession)), "run", "left")
    same = F.slice("found", F.col("at") + 1, _RUN) == F.col("run_words")
    return hits.where(F.col("at").isNull() | (F.col("at") == 0) | F.col("template").isNotNull()).select(
        "row", "doc_id", F.size("found").cast("long").alias("n_words"), F.col("at").cast("long").alias("at"),
        F.when(same, F.col("template")).alias("template"), F.when(same, F.col("place")).alias("place"),
    )


def quoted_spans(hits: DataFrame) -> DataFrame:
    """Spans that quote a template: row, label, is_phrase, first_word, end_word and share.

    ``share`` is the part of the template's word runs that the span has. A phrase
    must be whole and on one diagonal; a notice may have edits.
    """
    texts = [text for _, text in PHRASES + NOTICES]
    diagonals = hits.where("template IS NOT NULL").groupBy("row", "template", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("at").alias("first_word"), (F.max("at") + _RUN).alias("end_word")
    )
    is_phrase = F.col("template") < len(PHRASES)
    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = is_phrase | (F.col("diagonal") - F.lag("diagonal", 1, -1 - SHIFT).over(in_order) > SHIFT)
    spans = diagonals.withColumn("span", F.sum(apart.cast("int")).over(in_order)).groupBy("row", "template", "span").agg(
        F.sum("votes").alias("votes"), F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")
    )
    size = F.size(words(_known(texts))) - _RUN + 1
    spans = spans.withColumn("is_phrase", is_phrase).withColumn("share", F.least(F.col("votes") / size, F.lit(1.0)))
    return spans.where(F.col("share") >= F.when(F.col("is_phrase"), 1.0).otherwise(QUOTED)).select(
        "row", _known([label for label, _ in PHRASES + NOTICES]).alias("label"), "is_phrase", "first_word", "end_word", "share"
    )


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Per document: its phrases, their first and last place, and the licences that it names or quotes.

    Reads doc_id and text; other columns are ignored. Null and empty texts have
    no words, labels or places; repeated rows are judged one by one; an empty
    table gives no rows. ``score`` is the greatest share of a template, 0 without any.
    """
    hits = stored(template_hits(documents), "license-hits")
    phrase = F.col("is_phrase")
    names = lambda label: F.array_join(F.sort_array(F.collect_set(label)), ",")
    found = quoted_spans(hits).groupBy("row").agg(
        F.count_if(phrase).alias("n_base"), F.min(F.when(phrase, F.col("first_word"))).alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).alias("last_word"),
        names(F.when(phrase, F.col("label"))).alias("base_labels"), names(F.col("label")).alias("labels"), F.max("share").alias("score"),
    )
    one_each = hits.where("at IS NULL OR at = 0").groupBy("row", "doc_id", "n_words").agg(F.lit(0).alias("_"))
    return one_each.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences of every document in the ``documents`` table."""
    return scan_licenses(read_table(spark, folder, "documents"))
