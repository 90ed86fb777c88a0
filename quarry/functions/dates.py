"""Date text normalization as a Column expression.

Formats are tried in a fixed order and the first that yields a valid calendar
date wins; with both month-first and day-first slash formats in the list,
03/04/2026 reads as 4 March 2026 and 31/02/2025 matches none and is kept.
Each format is a whole-text regular expression plus ``try_make_timestamp``
so invalid dates fall through instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import ustrip

# English three-letter month abbreviations, matched in any case.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
_MON = "(" + "|".join(MONTHS) + ")"
_D12 = r"([0-9]{1,2})"
_Y4 = r"([0-9]{4})"
_HMS = r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"

# (regex, group order) in the order the formats are tried:
#   yyyy-mm-dd, dd-mm-yyyy, mm/dd/yyyy, dd/mm/yyyy, yyyy/mm/dd,
#   yyyy-mm-ddTHH:MM:SS, yyyy-mm-ddTHH:MM:SS.ffffffZ, 'Mon dd, yyyy', 'dd Mon yyyy'
DATE_FORMATS = (
    (rf"^{_Y4}-{_D12}-{_D12}$", ("y", "m", "d")),
    (rf"^{_D12}-{_D12}-{_Y4}$", ("d", "m", "y")),
    (rf"^{_D12}/{_D12}/{_Y4}$", ("m", "d", "y")),
    (rf"^{_D12}/{_D12}/{_Y4}$", ("d", "m", "y")),
    (rf"^{_Y4}/{_D12}/{_D12}$", ("y", "m", "d")),
    (rf"(?i)^{_Y4}-{_D12}-{_D12}T{_HMS}$", ("y", "m", "d", "H", "M", "S")),
    (rf"(?i)^{_Y4}-{_D12}-{_D12}T{_HMS}\.([0-9]{{1,6}})Z$", ("y", "m", "d", "H", "M", "S", "f")),
    (rf"(?iU)^{_MON}\s+{_D12},\s+{_Y4}$", ("b", "d", "y")),
    (rf"(?iU)^{_D12}\s+{_MON}\s+{_Y4}$", ("d", "b", "y")),
)

_STRFTIME = {"%Y": "yyyy", "%m": "MM", "%d": "dd", "%H": "HH", "%M": "mm", "%S": "ss",
             "%y": "yy", "%b": "MMM", "%B": "MMMM", "%j": "DDD", "%%": "%"}


def spark_date_pattern(output_format: str | None) -> str:
    """strftime-style output format -> Spark datetime pattern.

    'YYYY-MM-DD' (the seeded configuration value) means ISO dates."""
    if not output_format or output_format.strip().upper() == "YYYY-MM-DD":
        return "yyyy-MM-dd"
    out, literal, i = [], [], 0
    while i < len(output_format):
        tok = output_format[i:i + 2]
        if tok in _STRFTIME:
            if literal:
                out.append("'" + "".join(literal).replace("'", "''") + "'")
                literal = []
            out.append(_STRFTIME[tok])
            i += 2
        else:
            literal.append(output_format[i])
            i += 1
    if literal:
        out.append("'" + "".join(literal).replace("'", "''") + "'")
    return "".join(out)


def _month_number(name: Column) -> Column:
    expr = F.lit(None).cast("int")
    for i, m in enumerate(MONTHS, start=1):
        expr = F.when(F.lower(name) == m, F.lit(i)).otherwise(expr)
    return expr


def _candidate(s: Column, regex: str, order: tuple) -> Column:
    parts = {}
    for idx, key in enumerate(order, start=1):
        parts[key] = F.regexp_extract(s, regex, idx)
    year = parts["y"].try_cast("int")
    month = _month_number(parts["b"]) if "b" in parts else parts["m"].try_cast("int")
    day = parts["d"].try_cast("int")
    hh = parts["H"].try_cast("int") if "H" in parts else F.lit(0)
    mi = parts["M"].try_cast("int") if "M" in parts else F.lit(0)
    ss = parts["S"].try_cast("int") if "S" in parts else F.lit(0)
    valid_time = (hh <= 23) & (mi <= 59) & (ss <= 59) & (year >= 1)
    ts = F.try_make_timestamp(year, month, day, hh, mi, ss.cast("decimal(8,6)"))
    return F.when(s.rlike(regex) & valid_time, ts)


def parse_date_text(c: Column) -> Column:
    """Timestamp of the first format that reads the stripped text, else null."""
    s = ustrip(c)
    return F.coalesce(*[_candidate(s, rx, order) for rx, order in DATE_FORMATS])


def normalize_date(c: Column, pattern: str | Column = "yyyy-MM-dd") -> Column:
    """Rewrite date text with ``pattern``; text that reads as no date is kept."""
    ts = parse_date_text(c)
    fmt = pattern if isinstance(pattern, Column) else F.lit(pattern)
    return F.when(ts.isNotNull(), F.call_function("date_format", ts, fmt)).otherwise(c)
