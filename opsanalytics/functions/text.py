"""Text clean-up: diacritic folding, character stripping and word splitting."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters without a canonical decomposition and their base letters.
_STROKED = {"ø": "o", "Ø": "O", "đ": "d", "Đ": "D", "ħ": "h", "Ħ": "H", "ł": "l", "Ł": "L", "ı": "i", "ŧ": "t", "Ŧ": "T"}
# Letters that fold to two characters.
FOLD_PAIRS = [("æ", "ae"), ("Æ", "AE"), ("ß", "ss"), ("þ", "th"), ("Þ", "TH"), ("œ", "oe"), ("Œ", "OE"), ("ð", "d"), ("Ð", "D")]


def _fold_table() -> tuple[str, str]:
    """One-for-one folds of the accented Latin letters (U+00C0 to U+024F, U+1E00 to U+1EFF).

    A letter folds to the first character of its canonical decomposition when that
    is an ASCII letter (é is e plus an accent); stroked letters come from ``_STROKED``.
    """
    src, dst = [], []
    for code in [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)]:
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)[0]
        if ch in _STROKED:
            base = _STROKED[ch]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


FOLD_FROM, FOLD_TO = _fold_table()


def fold_diacritics(c: str | Column) -> Column:
    """Fold Latin diacritics to base letters (é to e, ø to o, æ to ae, ß to ss); other characters stay."""
    x = F.col(c) if isinstance(c, str) else c
    for src, dst in FOLD_PAIRS:
        x = F.replace(x, F.lit(src), F.lit(dst))
    return F.regexp_replace(F.translate(x, FOLD_FROM, FOLD_TO), r"(?<=[A-Za-z])[\u0300-\u036F]+", "")


def strip_non_alnum(c: str | Column) -> Column:
    """Remove every character that is not a Unicode letter or decimal digit."""
    x = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(x, r"[^\p{L}\p{Nd}]", "")


def words(c: str | Column) -> Column:
    """Lower-cased words: maximal runs of Unicode letters and digits, as an array."""
    x = F.col(c) if isinstance(c, str) else c
    parts = F.split(F.lower(x), r"[^\p{L}\p{Nd}]+")
    return F.filter(parts, lambda w: w != "")


def has_word(c: str | Column, term: str) -> Column:
    """True when ``term`` is one of the :func:`words` of the text, without splitting it:
    the lower-cased term must occur with no letter or digit directly before or after it.
    A term holding any other character can never be a word and never matches."""
    t = term.lower()
    if not t or not all(unicodedata.category(ch).startswith("L") or unicodedata.category(ch) == "Nd" for ch in t):
        return F.lit(False)
    x = F.lower(F.col(c) if isinstance(c, str) else c)
    # the substring test is cheap and rejects most texts before the regular expression runs
    return x.contains(t) & x.rlike(r"(?<![\p{L}\p{Nd}])" + re.escape(t) + r"(?![\p{L}\p{Nd}])")


def key_value_lines(c: str | Column, sep: str = ":") -> Column:
    """``name : value`` lines of a text (status command output) as an array of
    (name, value) structs; lines without the separator are skipped."""
    x = F.col(c) if isinstance(c, str) else c
    pattern = r"^\s*([^" + re.escape(sep) + r"]+?)\s*" + re.escape(sep) + r"\s*(.*?)\s*$"
    lines = F.split(x, r"\r?\n")
    kept = F.filter(lines, lambda line: line.rlike(pattern))
    return F.transform(kept, lambda line: F.struct(F.regexp_extract(line, pattern, 1).alias("name"),
                                                   F.regexp_extract(line, pattern, 2).alias("value")))
