"""Injection patterns and address-shape checks for control text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import ustrip

# SQL injection signatures (case-insensitive, anywhere in the text).
SQL_INJECTION_RE = (
    r"(\b(SELECT|INSERT|UPDATE|DELETE|DROP|CREATE|ALTER|TRUNCATE|EXEC|EXECUTE|UNION|SCRIPT|"
    r"DECLARE|CAST|CONVERT|XP_|SP_|XP_CMDSHELL|SLEEP\s*\(|WAITFOR\s+DELAY|BENCHMARK\s*\(|"
    r"PG_SLEEP|PG_DUMP|PG_RESTORE|OR\s+1\s*=\s*1|AND\s+1\s*=\s*1|OR\s+'[^']*'\s*=\s*'[^']*'|"
    r"1\s*=\s*1|1\s*=\s*0)\b)|('--|\";\s*--|';\s*DROP|--\s*$|/\*|\*/)"
)
# Script injection signatures (case-insensitive, anywhere in the text).
SCRIPT_INJECTION_RE = (
    r"(<\s*script|</\s*script|javascript\s*:|vbscript\s*:|on\w+\s*=\s*[\"']?|<\s*iframe|"
    r"<\s*object|<\s*embed|<\s*form|eval\s*\(|document\s*\.|window\s*\.|alert\s*\(|"
    r"confirm\s*\(|prompt\s*\(|expression\s*\(|url\s*\()"
)

# Java flags that give Python's default str-pattern semantics: ignore case,
# Unicode-aware \w \s \b, '$' before a final newline only.
_PY_FLAGS = "(?iU)"

IPV4_RE = r"^((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])$"


def sql_injection(c: Column) -> Column:
    return F.coalesce(c.rlike(_PY_FLAGS + SQL_INJECTION_RE), F.lit(False))


def script_injection(c: Column) -> Column:
    return F.coalesce(c.rlike(_PY_FLAGS + SCRIPT_INJECTION_RE), F.lit(False))


def _hextets(text: Column) -> Column:
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ":", -1))


def _all_hex(groups: Column) -> Column:
    return F.forall(groups, lambda g: g.rlike(r"^[0-9a-fA-F]{1,4}$"))


def _ipv6_ok(s: Column) -> Column:
    """Well-formed IPv6 text: eight hex groups of 1-4 digits, or fewer around
    one '::', optionally ending in an embedded IPv4 address."""
    tail = F.try_element_at(F.split(s, ":", -1), F.lit(-1))
    has_v4 = tail.contains(".")
    head = F.when(has_v4, F.substring(s, F.lit(1), F.length(s) - F.length(tail))).otherwise(s)
    head = F.when(has_v4 & ~head.endswith("::"), F.regexp_replace(head, ":$", "")).otherwise(head)
    needed = F.when(has_v4, F.lit(6)).otherwise(F.lit(8))
    pieces = F.split(head, "::", -1)
    left, right = _hextets(F.try_element_at(pieces, F.lit(1))), _hextets(F.try_element_at(pieces, F.lit(2)))
    plain = (F.size(pieces) == 1) & (F.size(_hextets(head)) == needed) & _all_hex(_hextets(head))
    compressed = ((F.size(pieces) == 2) & _all_hex(left) & _all_hex(right)
                  & (F.size(left) + F.size(right) <= needed - 1))
    v4_ok = ~has_v4 | tail.rlike(IPV4_RE)
    return s.contains(":") & v4_ok & (plain | compressed)


def clean_ip(c: Column) -> Column:
    """Stripped text when it is a well-formed IPv4 or IPv6 address, else null."""
    s = ustrip(c)
    ok = s.rlike(IPV4_RE) | _ipv6_ok(s)
    return F.when(F.coalesce(ok, F.lit(False)), s)
