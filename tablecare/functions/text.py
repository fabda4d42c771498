"""Text column expressions: trimming, placeholder nulling and word-wise title case.

All of them are built-in Spark expressions, so they run inside the JVM without Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer characters removed by trimming: Unicode White_Space plus the separators U+001C-U+001F.
OUTER_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b))) + \
    "\u2028\u2029\u202f\u205f\u3000"

# Maximal runs of cased letters, or of anything else; a title-cased word is one letter run.
CASED_RUN_PATTERN = r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+"
STARTS_WITH_LETTER = r"\A[\p{Lu}\p{Ll}\p{Lt}]"
LETTERS_AND_SPACES = r"^[\p{Lu}\p{Ll}\p{Lt} ]*$"
# Texts that a step leaves as they are, told by a short test: a visible ASCII character at both ends, and up
# to eight title-cased ASCII words (longer texts take the general way).
VISIBLE_ENDS = r"\A[!-~](?s:.*[!-~])?\z"
TITLE_CASED = r"\A[A-Z][a-z]*+(?: [A-Z][a-z]*+){0,7}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_outer(c: str | Column) -> Column:
    """Strip leading and trailing white space (Unicode White_Space and U+001C-U+001F).

    ``F.trim`` alone only strips the ASCII space, so the characters are listed. A regular
    expression would search the whole text instead of its ends. Inner characters, including
    U+200B, are kept. NULL stays NULL. Comparing with the list is slow, so texts without outer white
    space are let through first.
    """
    col = _col(c).cast("string")
    return F.when(col.rlike(VISIBLE_ENDS), col).otherwise(F.btrim(col, F.lit(OUTER_SPACE)))


def nullify(c: str | Column, tokens: Iterable[str]) -> Column:
    """NULL where the value equals one of ``tokens`` exactly (case-sensitive)."""
    col = _col(c)
    return F.when(~col.isin(list(tokens)), col)


def title_case(c: str | Column) -> Column:
    """Word-wise title case in which any character that is not a cased letter starts a word.

    ``t-shirt`` gives ``T-Shirt`` and ``4k TV`` gives ``4K Tv``. ``F.initcap`` alone only
    splits on spaces, so the text is split into letter and non-letter runs, each run is
    capitalised and the runs are joined again.
    """
    col = _col(c)
    runs = F.regexp_extract_all(col, F.lit(CASED_RUN_PATTERN), 0)
    # initcap would also raise cased symbols that are not letters, such as circled ones.
    split = F.array_join(F.transform(
        runs, lambda r: F.when(r.rlike(STARTS_WITH_LETTER), F.initcap(r)).otherwise(r)), "")
    # Fast path: with only cased letters and spaces, the words are exactly the letter
    # runs, and initcap alone gives the same result.
    return F.when(col.rlike(LETTERS_AND_SPACES), F.initcap(col)).otherwise(split)


def clean_text(c: str | Column, tokens: Iterable[str], recase: bool) -> Column:
    """One cleaning pass: trim, turn placeholder texts into NULL, optionally title-case.

    A text that is title-cased already and no placeholder is let through first, since seeing that costs
    far less than the steps.
    """
    tokens = list(tokens)
    v = nullify(trim_outer(c), tokens)
    if not recase:
        return v
    col = _col(c).cast("string")
    return F.when(col.rlike(TITLE_CASED) & ~col.isin(tokens), col).otherwise(title_case(v))
