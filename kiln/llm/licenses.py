"""Search for license notices by set containment, with filters that keep it exact.

Every template is a set of words. A block of text matches when it holds at
least the stated share of them. If a template of n words needs k of them, any
matching block holds at least one of its n - k + 1 globally rarest words, so
only places where such a word stands are looked at (prefix filter). Blocks
reach no further than the template is long (length filter), and a place whose
surroundings hold too few template words is dropped before its blocks are
compared (positional filter). Short phrases are templates that need all their
words, in order. Where one notice nearly holds another one with a different
label, the words that tell them apart are needed in any case.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Separates words: ASCII other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases and their labels; all words must stand consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Notices and their labels; most of the words must stand close together.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nd 4 0": "cc-by-nd",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}


def with_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, words): the text's words in lower case (A-Z only); none for a null text."""
    lower = F.translate(F.coalesce(F.col(text_col), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(F.col(id_col).cast("long").alias("id"),
                       F.array_remove(F.split(lower, SEPARATORS), "").alias("words"))


def word_counts(words: DataFrame, wanted: list[str]) -> dict[str, int]:
    """How often each wanted word stands in the whole corpus."""
    found = F.filter("words", lambda w: w.isin(wanted))
    rows = words.select(F.explode(found).alias("w")).groupBy("w").count().collect()
    return {w: 0 for w in wanted} | {r["w"]: r["count"] for r in rows}


def telling_words(text: str, notices: dict[str, str], containment: float) -> list[str]:
    """The words of a notice without which a text may hold another notice, with another label, instead."""
    words = set(text.split())
    others = [set(t.split()) for t, label in notices.items() if label != notices[text]]
    return sorted({w for o in others if len(words & o) >= containment * len(words) for w in words - o})


def _template_rows(counts: dict[str, int], phrases: dict[str, str], notices: dict[str, str],
                   containment: float) -> list[tuple]:
    """(rare word, its place in the phrase, label, exact, words, how many are needed, which are needed)."""
    rows = []
    for text, label, exact in ([(t, x, True) for t, x in phrases.items()]
                               + [(t, x, False) for t, x in notices.items()]):
        words = text.split()
        distinct = sorted(set(words), key=lambda w: (counts[w], w))
        need = len(distinct) if exact else math.ceil(containment * len(distinct))
        telling = [] if exact else telling_words(text, notices, containment)
        for w in distinct[:len(distinct) - need + 1]:
            rows += [(w, i, label, exact, words, need, telling) for i, x in enumerate(words) if x == w][:None if exact else 1]
    return rows


def license_findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                     containment: float = 0.8) -> DataFrame:
    """One row per document with the license phrases and notices in its whole text.

    ``places`` holds (start, end, label) of every phrase, counted in words from
    0; ``labels`` those of phrases and notices; ``score`` is the largest share
    of a template found, 0 if none reaches ``containment``. Templates are few
    and written in code, so they are broadcast. Null and empty texts have no
    words and no finding. Rows without an id are reported under a null id.
    Rows that share an id are reported together; exact copies count once.
    """
    texts = with_words(docs, id_col, text_col)
    vocabulary = sorted({w for t in [*phrases, *notices] for w in t.split()})
    rows = _template_rows(word_counts(texts, vocabulary), phrases, notices, containment)
    templates = docs.sparkSession.createDataFrame(
        rows, "rare string, offset int, label string, exact boolean, template array<string>, need int,"
              " telling array<string>")
    reach = max(len(r[4]) for r in rows)
    rare = sorted({r[0] for r in rows})
    # Places of rare words, each with the words around it: `reach` before it and as many from it on.
    spots = F.expr("filter(transform(words, (w, i) -> if(w in ("
                   + ", ".join(f"'{w}'" for w in rare) + "), i, null)), i -> i is not null)")
    around = F.expr(f"transform(spots, i -> struct(words[i] as rare, i as at, least(i, {reach}) as before,"
                    f" slice(words, greatest(i - {reach}, 0) + 1, least(i, {reach}) + {reach}) as near))")
    places = (texts.withColumn("spots", spots)
              .select("id", F.size("words").cast("long").alias("n_words"), F.explode_outer(around).alias("x"))
              .select("id", "n_words", "x.*"))
    long = "size(template)"
    exact_hit = f"slice(near, before - offset + 1, {long}) = template"
    # Of a notice only blocks that hold the rare word matter: they start up to its length earlier.
    blocks = (f"transform(sequence(greatest(before - {long} + 1, 0), before),"
              f" s -> if(size(array_except(telling, slice(near, s + 1, {long}))) = 0,"
              f" size(array_intersect(slice(near, s + 1, {long}), template)), 0))")
    enough = (f"size(array_intersect(slice(near, greatest(before - {long} + 1, 0) + 1, 2 * {long}), template))"
              " >= need")
    share = (f"case when rare is null or template is null then 0d"
             f" when exact then if(before >= offset, if({exact_hit}, 1d, 0d), 0d)"
             f" when {enough} then array_max({blocks}) / size(array_distinct(template)) else 0d end")
    found = (places.join(F.broadcast(templates), "rare", "left").withColumn("share", F.expr(share))
             .withColumn("hit", F.expr(f"share >= if(exact, 1d, {containment}d)")))
    phrase = F.when(F.col("hit") & F.col("exact"), F.struct(
        (F.col("at") - F.col("offset")).cast("long").alias("start"),
        (F.col("at") - F.col("offset") + F.size("template")).cast("long").alias("end"), "label"))
    return found.groupBy("id").agg(
        F.max("n_words").alias("n_words"), F.sort_array(F.collect_set(phrase)).alias("places"),
        F.sort_array(F.collect_set(F.when(F.col("hit"), F.col("label")))).alias("labels"),
        F.coalesce(F.max(F.when(F.col("hit"), F.col("share"))), F.lit(0.0)).alias("score"))
