"""Removal of passages that repeat across documents, by windows of three lines.

Every run of three consecutive lines is hashed. A window seen before, in a
document with a smaller id or further up in the same one, marks its three
lines; overlapping windows merge, and the marked lines are removed. The first
occurrence always stays.

Lines may hold whole paragraphs, so longer ones are first cut into shorter
ones, at words whose hash is the least among their neighbours. The words alone
decide where that is: a passage is cut alike wherever it stands in a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.texts import stored

WINDOW = 3
#: A line is cut where a word's hash is the least of this many words on each side, so about every seventh word.
NEAR = 3


def _cut(docs: DataFrame) -> DataFrame:
    """(id, hashes of the words, words, bounds of the lines); docs: (id, text)."""
    words = docs.select(
        "id", F.split("text", r"\s+", -1).alias("words"), F.split("text", r"(?<=\s)(?=\S)", -1).alias("units"))
    # White space before the first word is a unit without a word.
    hashed = words.withColumn("hashes", F.transform("words", lambda w: F.when(w != "", F.xxhash64(w))))
    sides = [k for d in range(1, NEAR + 1) for k in (-d, d)]
    least = " and ".join(f"hashes[i] {'<' if k < 0 else '<='} get(hashes, i + {k})" for k in sides)
    inside = " and ".join(f"not contains(get(units, i + {k}), '\\n')" for k in range(-NEAR, NEAR))
    starts = f"i = if(words[0] = '', 1, 0) or contains(get(units, i - 1), '\\n') or ({least} and i + {NEAR} < size(units) and {inside})"
    return hashed.select("id", "words", "hashes", F.expr(
        f"concat(filter(sequence(0, size(units) - 1), i -> {starts}), array(size(units)))").alias("bounds"))


def _windows(docs: DataFrame) -> DataFrame:
    """(id, pos, end, a, b) per window: its words from ``pos`` to before ``end``, and 128 bits of hash.

    A window without a letter or digit (rulers) says nothing and is left out.
    """
    lines = F.expr(f"if(size(bounds) <= {WINDOW}, array(), transform(sequence(0, size(bounds) - 2), k -> aggregate("
                   "sequence(bounds[k], bounds[k + 1] - 1), 0L, (h, i) -> xxhash64(h, hashes[i]))))")
    hashed = ", ".join(f"lines[k + {i}]" for i in range(WINDOW))
    windows = F.expr(
        f"if(size(lines) < {WINDOW}, array(), transform(filter(sequence(0, size(lines) - {WINDOW}),"
        f" k -> exists(sequence(bounds[k], bounds[k + {WINDOW}] - 1), i -> words[i] rlike '[\\\\p{{L}}\\\\p{{N}}]')),"
        f" k -> struct(bounds[k] as pos, bounds[k + {WINDOW}] as end, xxhash64({hashed}) as a, xxhash64(1, {hashed}) as b)))")
    # A filter on the arrays would be moved below them and hash all words anew for each word.
    return (_cut(docs).withColumn("lines", lines).select("id", F.explode_outer(windows).alias("x"))
            .where("x is not null").select("id", "x.*"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(id, spans): the windows that have occurred earlier, as sorted (pos, end) in words; docs: (id, text)."""
    windows = stored(_windows(docs), "line-windows")
    first = (windows.groupBy("a", "b").agg(F.min(F.struct("id", "pos")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("a", "b", "first"))
    return (windows.join(first, ["a", "b"]).where(F.struct("id", "pos") > F.col("first"))
            .groupBy("id").agg(F.sort_array(F.collect_set(F.struct("pos", "end"))).alias("spans")))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (id, text without repeated passages, n_lines, n_removed).

    Repeated lines go whole. Where a passage begins or ends inside a line, up to
    one cut of the line is kept at that end, about seven words and seldom more
    than fifteen. ``n_removed`` counts the lines of which nothing is left.
    Words are cut at ASCII white space, which doesn't count in comparisons.

    Texts without a repeated passage come back unchanged, null texts as null
    with no lines. An empty text has one empty line. Ids are expected to be
    unique; rows that share one count as copies at the same place and lose the
    same words, and rows without an id are returned unchanged.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spans = repeated_spans(rows.where("id is not null and text is not null"))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n", -1)))
    found = (rows.join(spans, "id", "left").withColumn("n_lines", n_lines)
             .withColumn("units", F.when(F.col("spans").isNotNull(), F.split("text", r"(?<=\s)(?=\S)", -1))))
    # Spans that touch are one gap; heads holds the first span of each gap.
    gaps = (found.withColumn("heads", F.expr(
                "filter(sequence(0, size(spans) - 1), i -> i = 0 or spans[i].pos > spans[i - 1].end)"))
            .withColumn("gaps", F.expr(
                "transform(heads, (h, k) -> struct(spans[h].pos as pos,"
                " spans[coalesce(get(heads, k + 1), size(spans)) - 1].end as end))")))
    # A gap that begins inside a line and reaches beyond it leaves the line break.
    before, last = "coalesce(get(gaps, k - 1).end, 0)", "element_at(gaps, -1).end"
    text = (f"concat(if(g.pos = {before}, '', array_join(transform(sequence({before}, g.pos - 1), i -> get(units, i)), '')),"
            " if(g.pos > 0 and not contains(get(units, g.pos - 1), '\\n')"
            " and exists(sequence(g.pos, g.end - 1), i -> contains(get(units, i), '\\n')), '\\n', ''))")
    rest = F.expr(f"concat(array_join(transform(gaps, (g, k) -> {text}), ''),"
                  f" array_join(slice(units, {last} + 1, greatest(size(units) - {last}, 0)), ''))")
    # Without its last line, a text ends before the line break.
    closed = F.when(F.expr(f"{last} >= size(units) and not contains(element_at(units, -1), '\\n')"),
                    F.regexp_replace("rest", r"\n\z", "")).otherwise(F.col("rest"))
    left = F.when(F.col("left") == "", 0).otherwise(F.size(F.split("left", "\n", -1)))
    return (gaps.withColumn("rest", F.when(F.col("spans").isNotNull(), rest)).withColumn("left", closed)
            .select("id", F.coalesce("left", "text").alias("text"), F.col("n_lines").cast("long").alias("n_lines"),
                    F.when(F.col("left").isNull(), 0).otherwise(F.col("n_lines") - left).cast("long").alias("n_removed")))
