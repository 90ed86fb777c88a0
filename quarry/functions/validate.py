"""Format checks of canonical values, as boolean Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import unicode_digit_count, ustrip

# Format rules per validation type (matched against the stripped text).
EMAIL_RE = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"
GSTIN_RE = r"^[0-9]{2}[A-Z]{5}[0-9]{4}[A-Z][1-9A-Z]Z[0-9A-Z]$"
URL_RE = r"^https?://[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}(/.*)?$"
SKU_RE = r"^[a-zA-Z0-9_-]+$"
SNAKE_CASE_RE = r"^[a-z0-9]+(_[a-z0-9]+)*\z"
PHONE_MIN_DIGITS = 7


def _full(c: Column, regex: str) -> Column:
    # ``(?s)`` lets '.' span line breaks inside the text, as the URL path allows.
    return c.rlike("(?s)" + regex)


def value_is_valid(value_text: Column, validation_type: Column | str) -> Column:
    """Null or blank passes; EMAIL/GSTIN/URL/SKU/PHONE are checked; any other
    type passes.  ``validation_type`` is compared upper-cased."""
    vt = F.upper(validation_type if isinstance(validation_type, Column) else F.lit(validation_type))
    t = ustrip(value_text)
    check = (F.when(vt == "EMAIL", _full(t, EMAIL_RE))
             .when(vt == "GSTIN", _full(F.upper(t), GSTIN_RE))
             .when(vt == "URL", _full(t, URL_RE))
             .when(vt == "SKU", _full(t, SKU_RE))
             .when(vt == "PHONE", unicode_digit_count(t) >= PHONE_MIN_DIGITS)
             .otherwise(F.lit(True)))
    return F.when(value_text.isNull() | (t == ""), F.lit(True)).otherwise(F.coalesce(check, F.lit(True)))


def is_snake_case(c: Column) -> Column:
    return c.rlike(SNAKE_CASE_RE)
