"""String column expressions with the exact semantics the line-based jobs rely on.

Spark's default ``trim`` and ``split`` differ from the line tools the feeds were designed for:
``trim`` keeps tabs and carriage returns, and ``split`` keeps trailing empty fields. The helpers
here restate those rules with built-in functions so that everything stays inside whole-stage
code generation. They avoid regular expressions: a filter on a derived column is pushed
below the projection that defines it, so its defining expression may be evaluated several
times per row and must be cheap.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a control-and-space trim: every code point up to U+0020.
CONTROL_AND_SPACE_CHARS = "".join(chr(i) for i in range(0x21))

# URL prefixes that decide the connection type of a network URL (case-sensitive).
SECURED_PREFIX = "https:"
NON_SECURED_PREFIX = "http:"
SECURED_LABEL = "Secured_connection"
NON_SECURED_LABEL = "Non_Secured_connection"
NO_PROTOCOL_LABEL = "No_Protocol"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(c: Column | str) -> Column:
    """Remove one carriage return at the very end of a line (CR LF files read line by line)."""
    col = _col(c)
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)


def trim_control(c: Column | str) -> Column:
    """Strip every character up to U+0020 from both ends (spaces, tabs, CRs, other controls)."""
    return F.trim(_col(c), F.lit(CONTROL_AND_SPACE_CHARS))


def _check_sep(sep: str) -> None:
    if len(sep) != 1:
        raise ValueError("the field separator must be a single character")


def _without_trailing(col: Column, sep: str) -> Column:
    return F.rtrim(col, F.lit(sep))


def split_fields(c: Column | str, sep: str = ",") -> Column:
    """Split on every separator, quotes not special, dropping trailing empty fields.

    An empty line gives one empty field; a line made only of separators gives no field;
    ``'a,b,,'`` gives two fields and ``',,a'`` three.
    """
    _check_sep(sep)
    col = _col(c)
    stripped = _without_trailing(col, sep)
    only_separators = (F.length(col) > 0) & (F.length(stripped) == 0)
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(
        F.split(stripped, re.escape(sep), -1)
    )


def field_count(c: Column | str, sep: str = ",") -> Column:
    """Number of fields :func:`split_fields` gives, computed without building the array."""
    _check_sep(sep)
    col = _col(c)
    stripped = _without_trailing(col, sep)
    separators = F.length(stripped) - F.length(F.replace(stripped, F.lit(sep), F.lit("")))
    return (
        F.when(F.length(col) == 0, F.lit(1))
        .when(F.length(stripped) == 0, F.lit(0))
        .otherwise(separators + 1)
    )


def field_at(c: Column | str, index: int, sep: str = ",") -> Column:
    """Field ``index`` (0-based) of :func:`split_fields`, without building the array. Only
    meaningful when the line has more than ``index`` fields."""
    _check_sep(sep)
    stripped = _without_trailing(_col(c), sep)
    head = F.substring_index(stripped, sep, index + 1)
    return head if index == 0 else F.substring_index(head, sep, -1)


def tokenize_spaces(c: Column | str) -> Column:
    """Split text at every single space, keeping empty tokens, case and punctuation."""
    return F.split(_col(c), " ", -1)


def normalize_upper(c: Column | str) -> Column:
    """Control-and-space trim followed by a full Unicode upper-case (so 'ß' becomes 'SS')."""
    return F.upper(trim_control(c))


def scrub_letters(c: Column | str) -> Column:
    """Keep ASCII letters and spaces only, then collapse runs of spaces to one; nulls pass through.

    'Pathway - 2X (with dental)' becomes 'Pathway X with dental'.
    """
    letters = F.regexp_replace(_col(c), "[^A-Za-z ]", "")
    return F.regexp_replace(letters, " {2,}", " ")


def url_protocol(c: Column | str) -> Column:
    """Label a URL by its scheme prefix; anything else, null included, has no protocol."""
    col = _col(c)
    return (
        F.when(col.startswith(SECURED_PREFIX), F.lit(SECURED_LABEL))
        .when(col.startswith(NON_SECURED_PREFIX), F.lit(NON_SECURED_LABEL))
        .otherwise(F.lit(NO_PROTOCOL_LABEL))
    )


def composite_key(*cols: Column | str, sep: str = "") -> Column:
    """Decimal text of each value joined by ``sep``; null when any part is null."""
    parts = [_col(c).cast("string") for c in cols]
    if not sep:
        return F.concat(*parts)
    joined = []
    for i, part in enumerate(parts):
        if i:
            joined.append(F.lit(sep))
        joined.append(part)
    return F.concat(*joined)


def decimal_number(text: str | Column) -> Column:
    """A decimal number written as text, white space around it allowed, as a double. Anything else
    is null, names like ``NaN`` and type suffixes like ``12d`` included."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(trim_control(c).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), trim_control(c).try_cast("double"))
