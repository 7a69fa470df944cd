"""Column expressions over text: literal splitting, blank tests, search tokens.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A value is blank when it is empty or made only of Unicode white space
# (White_Space property, which includes U+00A0 and U+3000). Plain `trim`
# and the ASCII `\s` miss those two.
BLANK_PATTERN = r"(?U)^\s*$"

# Search tokens, in lower case: each Han character on its own (radicals and
# numerals included), and each maximal run of other letters and digits.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_literal(c: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping empty pieces.

    `split` takes a regular expression, so the separator is quoted; a bare
    ``|`` would otherwise split between every character.
    """
    return F.split(_col(c), re.escape(sep), -1)


def is_blank(c: Column | str) -> Column:
    """True for empty or all-white-space strings; NULL stays NULL."""
    return _col(c).rlike(BLANK_PATTERN)


def trimmed(c: Column | str) -> Column:
    """The text without Unicode white space at both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+\z", "")


def not_blank(c: Column | str) -> Column:
    """True for a non-NULL string with at least one non-space character."""
    c = _col(c)
    return c.isNotNull() & ~c.rlike(BLANK_PATTERN)


def search_token_count(c: Column | str) -> Column:
    """Number of search tokens of a text (0 for NULL), without building the array."""
    return F.coalesce(F.regexp_count(F.lower(_col(c)), F.lit(TOKEN_PATTERN)),
                      F.lit(0)).cast("int")


def search_tokens(c: Column | str) -> Column:
    """The search tokens of a text, in order, repeats kept; NULL gives []."""
    return F.coalesce(F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def fold_text(text: str | None) -> str | None:
    """One spelling per tag: NFKC (composes decomposed accents, folds full-width
    forms), case folding, and no leading or trailing Unicode white space."""
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).casefold().strip()


@F.pandas_udf(StringType())
def folded(texts: pd.Series) -> pd.Series:
    """:func:`fold_text` over Arrow batches (Spark has no Unicode normalisation)."""
    return texts.map(fold_text, na_action="ignore")
