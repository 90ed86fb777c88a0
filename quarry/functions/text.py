"""String column builders with the pipeline's exact text semantics.

Spark's own ``trim`` removes only ASCII spaces and ``initcap`` only
capitalizes after blanks, so the builders below use Java regular
expressions in Unicode mode to match the pipeline's rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the four information separators (0x1C-0x1F) that
# the pipeline's strip also removes.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_RE = rf"(?U)^{_WS}+|{_WS}+$"

# Null-like text, compared after stripping and lower-casing.
# At landing (file rows and payload profiles):
NULL_LIKE_LOAD = ("", "null", "none", "n/a", "na", "nil", "#n/a", "undefined",
                  "unknown", "-", "--", "0", "false")
# At staging (all-missing and any-missing checks):
NULL_LIKE_STAGING = ("", "null", "none", "n/a", "na", "nil", "undefined", "-")

# Letters that have case (upper, lower and title case letters).
_CASED = r"[\p{Lu}\p{Ll}\p{Lt}]"


def ustrip(c: Column) -> Column:
    """Strip Unicode white space from both ends."""
    return F.regexp_replace(c, _STRIP_RE, "")


def is_null_like(c: Column, values=NULL_LIKE_STAGING) -> Column:
    """Null, or stripped and lower-cased text within ``values``."""
    return c.isNull() | F.lower(ustrip(c)).isin(list(values))


def title_case(c: Column) -> Column:
    """Upper-case a cased letter that starts the text or follows a non-cased
    character; lower-case every other cased letter (o'brien -> O'Brien)."""
    pieces = F.split(c, rf"(?<!{_CASED})(?={_CASED})")
    return F.array_join(F.transform(pieces, lambda p: F.concat(
        _title_char(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))), "")


def _title_char(ch: Column) -> Column:
    """Title case of one character: letters whose upper case is two letters
    (ß -> Ss) keep the first upper and lower the rest; others use the
    character's own title-case form (dž -> Dž)."""
    up = F.upper(ch)
    return F.when(F.length(up) > 1, F.concat(F.substring(up, 1, 1), F.lower(F.substring(up, 2, 1 << 30)))) \
        .otherwise(F.initcap(ch))


def remove_special_chars(c: Column) -> Column:
    """Keep ASCII letters and digits and Unicode white space."""
    return F.regexp_replace(c, rf"(?U)[^a-zA-Z0-9\s\x{{1c}}-\x{{1f}}]", "")


def phone_digits(c: Column) -> Column:
    """Strip; keep a leading '+'; keep Unicode decimal digits; '' if none.
    Empty text and null stay as they are."""
    s = ustrip(c)
    digits = F.regexp_replace(s, r"(?U)\D", "")
    out = F.when(digits == "", F.lit("")).otherwise(
        F.concat(F.when(s.startswith("+"), F.lit("+")).otherwise(F.lit("")), digits))
    return F.when(c.isNull() | (c == ""), c).otherwise(out)


def unicode_digit_count(c: Column) -> Column:
    return F.length(F.regexp_replace(c, r"(?U)\D", ""))
