"""Sampling rates that bring a corpus to target shares of its domains.

A document may belong to several domains at once, such as pages that switch
language. Common words of labelled documents say how likely each domain is at
that word; a document's membership is the mean over its words. Rates between 0
and 1 are then fitted by projected gradient descent on least squares, so that
the expected number of words of each domain meets its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.texts import stored

SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Memberships are held in steps of this size, so that documents form a bounded number of cells.
STEP = 0.02


def _words(docs: DataFrame, text_col: str):
    return F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), SEPARATORS)


def domain_words(labelled: DataFrame, text_col: str = "text", domain_col: str = "domain",
                 limit: int = 20_000, vocabulary: int = 200) -> tuple[list[str], dict[str, list[float]]]:
    """The domains, and for each of the commonest words the chance of every domain there.

    ``labelled`` holds texts with a known domain; at most ``limit`` of them are
    used, chosen by hash. Counts are divided by the domain's size, so a large
    domain does not win a word by size alone.
    """
    sample = stored(labelled.where(F.col(domain_col).isNotNull())
                    .select(F.col(domain_col).cast("string").alias("domain"), F.col(text_col).alias("text"))
                    .orderBy(F.xxhash64("text")).limit(limit), "labelled-sample")
    counts = (sample.select("domain", F.explode(_words(sample, "text")).alias("word")).where("word <> ''")
              .groupBy("word").pivot("domain").count().na.fill(0))
    domains = counts.columns[1:]
    if not domains:
        return [], {}
    totals = counts.agg(*(F.sum(f"`{d}`") for d in domains)).first()
    share = [F.col(f"`{d}`") / max(t or 0, 1) for d, t in zip(domains, totals, strict=True)]
    top = counts.withColumn("share", F.array(*share)).orderBy(
        F.desc(F.aggregate("share", F.lit(0.0), lambda a, x: a + x)), "word").limit(vocabulary)
    return domains, {r["word"]: [(x + 1e-5) / (sum(r["share"]) + 1e-5 * len(domains)) for x in r["share"]]
                     for r in top.select("word", "share").collect()}


def memberships(docs: DataFrame, domains: list[str], chances: dict[str, list[float]],
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, p array<double>): how much of each document belongs to each domain.

    A document without any of the known words belongs evenly to all domains.
    """
    spark, k = docs.sparkSession, len(domains)
    table = spark.createDataFrame([(w, *p) for w, p in chances.items()],
                                  "word string, " + ", ".join(f"p{i} double" for i in range(k)))
    words = docs.select(F.col(id_col).cast("long").alias("id"), _words(docs, text_col).alias("words"))
    known = F.filter("words", lambda w: w.isin(list(chances)))
    found = (words.select("id", F.size(F.array_remove("words", "")).cast("long").alias("n"), known.alias("known"))
             .select("id", "n", F.explode_outer("known").alias("word"))
             .join(F.broadcast(table), "word", "left").groupBy("id")
             .agg(F.max("n").alias("n_words"), *(F.avg(f"p{i}").alias(f"p{i}") for i in range(k))))
    return found.select("id", "n_words", F.array(*(
        F.round(F.coalesce(F.col(f"p{i}"), F.lit(1 / k)) / STEP) * STEP for i in range(k))).alias("p"))


def _rate(moves: list[list[float]]):
    """The rate of a document with memberships ``p`` after the gradient steps so far."""
    rate = F.lit(1.0)
    if moves:
        steps = F.array(*(F.array(*map(F.lit, m)) for m in moves))
        rate = F.aggregate(steps, rate, lambda r, m: F.least(F.lit(1.0), F.greatest(F.lit(0.0), r - F.aggregate(
            F.zip_with("p", m, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x))))
    return rate


def fitted_steps(members: DataFrame, domains: list[str], weights: dict[str, float] | None = None,
                 temper: float = 0.9, rounds: int = 40, tolerance: float = 0.002) -> list[list[float]]:
    """Gradient steps whose rates bring expected words per domain to the target shares.

    ``weights`` default to the domains' present shares to the power ``temper``,
    which favours small domains. The total is the largest that the corpus can
    fill without repeating a document. Only one sum per domain and round
    reaches the driver.
    """
    k = range(len(domains))
    cells = stored(members.groupBy("p").agg(F.sum("n_words").alias("n")), "cells").coalesce(8)

    def totals(moves: list[list[float]]) -> list[float]:
        rate = cells.withColumn("r", _rate(moves) * F.col("n"))
        return [x or 0.0 for x in rate.agg(*(F.sum(F.col("r") * F.col("p")[i]) for i in k)).first()]

    have = totals([])
    if not sum(have):
        return []
    share = [weights.get(d, 0.0) if weights else (h / sum(have)) ** temper for d, h in zip(domains, have, strict=True)]
    total = min(h / w for h, w in zip(have, share, strict=True) if w > 0)
    target = [total * w for w in share]
    moves: list[list[float]] = []
    for _ in range(rounds):
        gaps = [(h - t) / max(f, 1.0) for h, t, f in zip(totals(moves), target, have, strict=True)]
        if max(map(abs, gaps)) <= tolerance:
            break
        moves.append(gaps)
    return moves


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None,
                 id_col: str = "doc_id", text_col: str = "text", domain_col: str = "lang", **fit) -> DataFrame:
    """(id, n_words, memberships map, rate, chosen) of every document.

    ``chosen`` draws each document with its rate by a hash of its id, so a rerun
    chooses the same ones. Null and empty texts have no words and belong evenly
    to all domains. Without labelled texts every rate is 1. Rows that share an
    id are judged as one document.
    """
    domains, chances = domain_words(labelled, text_col, domain_col)
    if not chances:
        domains, chances = ["all"], {"": [1.0]}
    members = stored(memberships(docs, domains, chances, id_col, text_col), "memberships")
    rate = _rate(fitted_steps(members, domains, weights, **fit))
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    return members.withColumn("rate", rate).select(
        "id", "n_words", F.map_from_arrays(F.array(*map(F.lit, domains)), "p").alias("memberships"),
        "rate", (draw < F.col("rate")).alias("chosen"))


def mixed_documents(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents drawn for the mix, with all their columns; rows without an id are left out."""
    left_out = mixing_rates(docs, labelled, id_col=id_col, **options).where("not chosen and id is not null")
    return docs.where(F.col(id_col).isNotNull()).join(left_out.select(F.col("id").alias(id_col)), id_col, "left_anti")
