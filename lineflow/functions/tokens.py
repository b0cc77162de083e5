"""Tokenizing text the way a space split of the original line does.

A line is split on single spaces.  Leading and interior empty tokens stay,
trailing empty tokens are dropped, an empty line is one empty token and a
line made only of spaces has no token at all.  Tabs, punctuation and case
are part of a token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _empty_tokens() -> Column:
    return F.array().cast("array<string>")


def split_tokens(line: Column | str, drop_empty: bool = False) -> Column:
    """Array of the space-separated tokens of ``line`` (NULL for a NULL line).

    ``rtrim`` removes trailing spaces only (not tabs), which is exactly the
    set of trailing empty tokens a space split discards.  With
    ``drop_empty=True`` every empty token is removed as well.
    """
    line = F.col(line) if isinstance(line, str) else line
    stripped = F.rtrim(line)
    tokens = (F.when(line == "", F.array(F.lit("")))
              .when(stripped == "", _empty_tokens())
              .otherwise(F.split(stripped, " ")))
    if drop_empty:
        tokens = F.filter(tokens, lambda t: t != "")
    return tokens


def nested_tokens(lines: Column | str) -> Column:
    """Tokens of every line of an ``array<string>`` column, in list order.

    A NULL list or a NULL line contributes no token.
    """
    lines = F.col(lines) if isinstance(lines, str) else lines
    per_line = F.transform(F.coalesce(lines, F.array().cast("array<string>")),
                           lambda ln: F.coalesce(split_tokens(ln), _empty_tokens()))
    return F.flatten(per_line)


# Token classes, first whole-token match wins: ASCII digits (or the empty
# token) are 0, ASCII lower case 1, ASCII upper case 2, anything else 3.
# ``\A`` and ``\z`` anchor the whole token (``$`` would also match before a
# final newline).
TOKEN_CLASS_PATTERNS = (
    (r"\A[0-9]*\z", 0),
    (r"\A[a-z]+\z", 1),
    (r"\A[A-Z]+\z", 2),
)
OTHER_CLASS = 3


def token_class(token: Column | str, buckets: int = 4) -> Column:
    """Class of a token (see :data:`TOKEN_CLASS_PATTERNS`) modulo ``buckets``."""
    token = F.col(token) if isinstance(token, str) else token
    expr = None
    for pattern, cls in TOKEN_CLASS_PATTERNS:
        cond = token.rlike(pattern)
        expr = F.when(cond, F.lit(cls)) if expr is None else expr.when(cond, F.lit(cls))
    return F.pmod(expr.otherwise(F.lit(OTHER_CLASS)), F.lit(buckets)).cast("int")
