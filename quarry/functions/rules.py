"""Transformation rule types for text values, by the name that rule rows give.

A type is a function of the text and of the rule's configuration (JSON text), both columns; values that are not text pass
unchanged.  ``TEXT_RULES["MASK"] = ...`` adds one for all jobs of the session."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import remove_special_chars, title_case, ustrip

TEXT_RULES: dict[str, Callable[[Column, Column], Column]] = {
    "TRIM": lambda text, config: ustrip(text),
    "UPPERCASE": lambda text, config: F.upper(text),
    "LOWERCASE": lambda text, config: F.lower(text),
    "TITLE_CASE": lambda text, config: title_case(text),
    "REMOVE_SPECIAL_CHARS": lambda text, config: remove_special_chars(text),
    "NORMALIZE_COUNTRY": lambda text, config: F.upper(ustrip(text)),
}
# Types with a compiled pattern, or that also take numbers.
OTHER_RULES = ("REGEX_REPLACE", "NORMALIZE_PHONE", "NORMALIZE_DATE")
