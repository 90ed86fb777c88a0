"""Python-dialect regular expressions configured in rule rows, run on the JVM.

Rule configs carry Python ``re`` patterns and replacement templates.  A small
vectorized helper checks each pattern with Python's own compiler and
translates pattern and template to Java syntax once per rule row; the
replacement itself then runs as Spark's ``regexp_replace`` on the JVM.
Rules are configuration, so the helper touches a few rows, never payloads.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

TRANSLATED_SCHEMA = T.StructType([
    T.StructField("py_ok", T.BooleanType()),
    T.StructField("java_pattern", T.StringType()),
    T.StructField("java_replacement", T.StringType()),
])


def python_pattern_ok(pattern: str | None) -> bool:
    if pattern is None:
        return False
    try:
        re.compile(pattern)
        return True
    except (re.error, RecursionError, OverflowError):
        return False


# Parts of a Python pattern that Java reads in another way, outside and inside of [...].
_OUTSIDE = re.compile(r"\\Z|\\.|\(\?P<(?P<group>\w+)>|\(\?P=(?P<back>\w+)\)|\{(?P<most>,\d+)\}|\{\d+(,\d*)?\}|\{|\[\^?\]?", re.DOTALL)
_INSIDE = re.compile(r"\\.|\]|\[|&", re.DOTALL)


def to_java_pattern(pattern: str) -> str:
    """The same pattern for Java: groups by number instead of name, a missing lower bound as 0, literal braces, and
    brackets and '&' inside of classes escaped.  Only a line feed ends a line, and classes cover Unicode, as in Python."""
    numbers = re.compile(pattern).groupindex
    out, at, in_class = ["(?dU)"], 0, False
    while found := (_INSIDE if in_class else _OUTSIDE).search(pattern, at):
        text = found[0]
        out.append(pattern[at:found.start()])
        at = found.end()
        if in_class:
            in_class = text != "]"
            out.append("\\" + text if text in "[&" else text)
        elif text.startswith("["):
            in_class = True
            out.append(text.replace("]", "\\]"))
        elif found["group"]:
            out.append("(")
        elif found["back"]:
            out.append(f"(?:\\{numbers[found['back']]})")
        elif found["most"]:
            out.append("{0" + found["most"] + "}")
        else:
            out.append({"\\Z": "\\z", "{": "\\{"}.get(text, text))
    return "".join([*out, pattern[at:]])


def to_java_replacement(template: str, pattern: str) -> str | None:
    """Python replacement template -> Java replacement string (None if invalid)."""
    compiled = re.compile(pattern)
    names = compiled.groupindex
    out, i = [], 0
    simple_escapes = {"n": "\n", "t": "\t", "r": "\r", "f": "\f", "v": "\v", "a": "\a", "b": "\b", "\\": "\\\\"}
    while i < len(template):
        ch = template[i]
        if ch == "\\" and i + 1 < len(template):
            nxt = template[i + 1]
            if nxt.isdigit():
                j = i + 1
                while j < len(template) and template[j].isdigit() and j - i <= 2:
                    j += 1
                num = int(template[i + 1:j])
                if num > compiled.groups:
                    return None
                out.append("$" + str(num))
                i = j
                continue
            if nxt == "g":
                m = re.match(r"\\g<([^>]*)>", template[i:])
                if not m:
                    return None
                ref = m.group(1)
                if ref.isdigit():
                    if int(ref) > compiled.groups:
                        return None
                    out.append("$" + ref)
                elif ref in names:
                    out.append("$" + str(names[ref]))
                else:
                    return None
                i += m.end()
                continue
            if nxt in simple_escapes:
                out.append(simple_escapes[nxt])
                i += 2
                continue
            if nxt.isalpha():
                return None
            out.append("\\\\" + ("\\$" if nxt == "$" else nxt))
            i += 2
            continue
        if ch == "$" or (ch.isdigit() and re.fullmatch(r"\$\d+", out[-1] if out else "")):
            out.append("\\" + ch)
        elif ch == "\\":
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "".join(out)


@pandas_udf(TRANSLATED_SCHEMA)
def translate_regex_rule(pattern: pd.Series, replacement: pd.Series) -> pd.DataFrame:
    ok, jp, jr = [], [], []
    for p, r in zip(pattern, replacement):
        good = python_pattern_ok(p)
        rep = None
        if good:
            try:
                rep = to_java_replacement("" if r is None else str(r), p)
            except (re.error, RecursionError):
                rep = None
        ok.append(good)
        jp.append(to_java_pattern(p) if good else None)
        jr.append(rep if good else None)
    return pd.DataFrame({"py_ok": ok, "java_pattern": jp, "java_replacement": jr})
