"""The library's fixtures, and a small table of documents with odd rows."""

from __future__ import annotations

import pytest

PROSE = [f"w{i}a w{i}b w{i}c w{i}d w{i}e w{i}f w{i}g w{i}h w{i}i w{i}j w{i}k w{i}l" for i in range(6)]
#: More columns than needed, some named like columns that the operators make.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, id long, kept boolean, "
          "n_words int, score string, word string, component string")
EXTRA = (7, True, 1, "x", "y", "z")


@pytest.fixture(scope="session")
def odd_docs(spark):
    texts = [(1, PROSE[0]), (2, PROSE[0]), (3, None), (4, ""), (5, " \n\t "), (6, "one"),
             (7, "\n".join(PROSE)), (8, "Intro\n" + "\n".join(PROSE[1:4]) + "\nend"), (8, PROSE[5]),
             (9, " ".join(PROSE) * 300), (None, PROSE[2]), (10, "naïve Ünï code ⼀ all rights  Reserved.")]
    return spark.createDataFrame([(i, t, None if i == 6 else "en", None if i == 7 else "s", 0, *EXTRA)
                                  for i, t in texts], SCHEMA)
