"""Search for credentials in text: known forms, and strings that look random.

Known forms are found by pattern. Other long strings are judged by two
character models, one of random strings and one of ordinary identifiers: a
string whose characters follow each other as in random strings, by a clear
margin per character, is reported too.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.texts import stored

#: The known forms, in the order in which spans of one start are listed.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?((?-i:[A-Za-z0-9+/_.=-]+))""",
                    re.ASCII | re.IGNORECASE)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

#: What may be a credential of unknown form: a long run that holds a digit and a letter.
UNKNOWN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")

ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_CODE = np.full(128, len(ALPHABET), np.int64)
_CODE[[ord(c) for c in ALPHABET]] = range(len(ALPHABET))


def _codes(text: str) -> np.ndarray:
    return _CODE[np.frombuffer(text.encode("ascii", "replace"), np.uint8) & 127]


def character_model(samples: Iterable[str]) -> np.ndarray:
    """Log-probabilities of each character after each other one, smoothed by one."""
    n = len(ALPHABET) + 1
    counts = np.ones((n, n))
    for text in samples:
        codes = _codes(text)
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def train_ratio(samples: DataFrame, limit: int = 20_000) -> np.ndarray:
    """Log-likelihood ratio of random to ordinary per pair of characters.

    ``samples``: (value string, random boolean). About ``limit`` of each label
    are used, those whose hash is below a bound that follows from how many
    there are; only they reach the driver.
    """
    values = stored(samples.where("value is not null").distinct(), "labelled-strings")
    sizes = {r["random"]: r["count"] for r in values.groupBy("random").count().collect()}

    def chosen(label: bool) -> list[str]:
        one_in = -(-sizes.get(label, 0) // limit) or 1
        rows = values.where((F.col("random") == label) & (F.pmod(F.xxhash64("value"), F.lit(one_in)) == 0)).collect()
        return [r["value"] for r in rows]

    return character_model(chosen(True)) - character_model(chosen(False))


def random_strings(n: int = 5_000, seed: int = 0) -> list[str]:
    """Strings drawn evenly from the alphabets that keys are made of."""
    draw = random.Random(seed)
    alphabets = (string.digits + "abcdef", string.ascii_uppercase + string.digits,
                 string.ascii_letters + string.digits, ALPHABET)
    return ["".join(draw.choices(draw.choice(alphabets), k=draw.randint(16, 48))) for _ in range(n)]


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Samples for ``train_ratio``: drawn random strings, and ordinary identifiers made of the texts' words.

    Identifiers in real use often end in a counter or a date, so each word
    comes bare, with a zero-padded number and with a date. Numbers follow from
    the word's hash.
    """
    drawn = docs.sparkSession.createDataFrame([(s, True) for s in random_strings()], "value string, random boolean")
    words = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(r"[A-Za-z_-]{4,}"), F.lit(0))).alias("w")).distinct()
    draw = "pmod(xxhash64(w), {})"
    number = f"lpad({draw.format(100_000)}, 4 + {draw.format(7)}, '0')"
    date = f"date_format(date_add(date'2000-01-01', cast({draw.format(12_000)} as int)), '{{}}')"
    mark = f"element_at(array('-', '_', ''), cast({draw.format(3)} as int) + 1)"
    forms = [f"concat(w, {mark}, {x})" for x in (number, date.format("yyyyMMdd"), date.format("yyyy-MM-dd"))]
    ordinary = words.select(F.explode(F.expr(f"array(w, {', '.join(forms)})")).alias("value"))
    return drawn.unionByName(ordinary.withColumn("random", F.lit(False)))


def looks_random(text: str, ratio: np.ndarray, margin: float) -> bool:
    codes = _codes(text)
    return len(codes) > 1 and float(ratio[codes[:-1], codes[1:]].mean()) > margin


def secret_spans(text: str, ratio: np.ndarray, margin: float = 0.5) -> list[tuple[int, int, int]]:
    """(start, place in KINDS, end) of every finding, sorted; code points, end exclusive.

    Strings of unknown form count only outside the known ones.
    """
    spans = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted((s, e) for s, _, e in spans)
    reach, at = 0, 0
    for m in UNKNOWN.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reach, at = max(reach, known[at][1]), at + 1
        if reach <= m.start() and looks_random(m[0], ratio, margin):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def find_secrets(docs: DataFrame, ratio: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                 margin: float = 0.5) -> DataFrame:
    """(id, spans array<struct<kind, start, end>>) of every document's whole text.

    Null and empty texts have no spans. Rows are independent: repeated ones
    give repeated results, and a null id stays null.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in secret_spans(t, ratio, margin)]
                     for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "spans": spans})

    return rows.mapInPandas(scan, "id long, spans array<struct<kind string, start long, end long>>")
