"""Text standardization: white space, title case, vocabularies and e-mail.

All helpers return Catalyst expressions (``regexp_replace``, ``initcap``,
``CASE``), so they run inside whole-stage codegen with no Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One Unicode white-space character: ASCII controls \t \n \v \f \r, the
# separators \x1c-\x1f, space, next-line, no-break space, ogham space, the
# en/em/thin spaces U+2000-U+200A, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WS_CHAR = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
WS_RUN = WS_CHAR + "+"
_OUTER_WS = f"^{WS_RUN}|{WS_RUN}$"

# Whole-match e-mail pattern; \z so that a trailing newline never passes.
EMAIL_PATTERN = r"^[a-z0-9._%+-]+@[a-z0-9-]+(\.[a-z0-9-]+)*\.[a-z]{2,}\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tidy(col: str | Column) -> Column:
    """Every white-space run becomes one space, ends are trimmed, blank is null."""
    spaced = F.regexp_replace(_c(col), WS_RUN, " ")
    return F.nullif(F.trim(spaced), F.lit(""))


def title_case(col: str | Column) -> Column:
    """Tidy, then upper-case the first character of each space-separated word.

    The rest of each word is lower-cased; apostrophes and hyphens do not start
    a word (``d'souza`` gives ``D'souza``) and caseless scripts pass unchanged.
    Idempotent, and independent of the input's case.
    """
    return F.initcap(tidy(col))


def vocab_key(col: str | Column) -> Column:
    """The ASCII letters and digits of a value, lower-cased: the matching key."""
    return F.lower(F.regexp_replace(_c(col), "[^A-Za-z0-9]", ""))


def _member_key(member: str) -> str:
    return "".join(ch for ch in member if ch.isascii() and ch.isalnum()).lower()


def canonical(col: str | Column, members: Iterable[str]) -> Column:
    """Map a raw value to its vocabulary member, ignoring case, spacing and punctuation.

    Values that match no member are only tidied, so unknown spellings such as
    ``Cash`` survive for review instead of being dropped.
    """
    key = vocab_key(col)
    expr = None
    for m in members:
        cond = key == F.lit(_member_key(m))
        expr = F.when(cond, F.lit(m)) if expr is None else expr.when(cond, F.lit(m))
    return expr.otherwise(tidy(col))


def is_member(col: str | Column, members: Iterable[str]) -> Column:
    """True when the value maps to a vocabulary member, false otherwise (null too)."""
    keys = [_member_key(m) for m in members]
    return F.coalesce(vocab_key(col).isin(keys), F.lit(False))


def normalize_email(col: str | Column) -> Column:
    """Trim Unicode white space at both ends and lower-case; null stays null."""
    return F.lower(F.regexp_replace(_c(col), _OUTER_WS, ""))


def email_is_valid(normalized: str | Column) -> Column:
    """Whole-pattern match of an already normalized address; null is invalid."""
    return F.coalesce(_c(normalized).rlike(EMAIL_PATTERN), F.lit(False))
