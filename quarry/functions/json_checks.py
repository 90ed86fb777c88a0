"""Size, depth and safety facts of JSON configuration documents.

Configuration documents are few and small; their recursive checks (depth of
nested objects and arrays, injection patterns in every key and string at any
depth) run in one vectorized helper per batch of config rows.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from quarry.functions.patterns import SCRIPT_INJECTION_RE, SQL_INJECTION_RE

_SQL = re.compile(SQL_INJECTION_RE, re.IGNORECASE)
_SCRIPT = re.compile(SCRIPT_INJECTION_RE, re.IGNORECASE)

LIMITS_SCHEMA = T.StructType([
    T.StructField("is_object", T.BooleanType()),
    T.StructField("n_keys", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("unsafe", T.BooleanType()),
])


def unsafe_text(s: str) -> bool:
    return bool(_SQL.search(s) or _SCRIPT.search(s))


def depth_of(v) -> int:
    """Containers count one level each; scalars add nothing."""
    if isinstance(v, dict):
        return 1 + max((depth_of(x) for x in v.values()), default=0)
    if isinstance(v, list):
        return 1 + max((depth_of(x) for x in v), default=0)
    return 0


def any_unsafe(v) -> bool:
    if isinstance(v, dict):
        return any(unsafe_text(str(k)) or any_unsafe(x) for k, x in v.items())
    if isinstance(v, list):
        return any(any_unsafe(x) for x in v)
    return isinstance(v, str) and unsafe_text(v)


def limits_of(text):
    try:
        obj = json.loads(text) if text is not None else None
    except (ValueError, RecursionError):
        obj = None
    if not isinstance(obj, dict):
        return False, None, None, None
    return True, len(obj), depth_of(obj), any_unsafe(obj)


@pandas_udf(LIMITS_SCHEMA)
def json_limits(doc: pd.Series) -> pd.DataFrame:
    rows = [limits_of(t) for t in doc]
    out = pd.DataFrame(rows, columns=["is_object", "n_keys", "depth", "unsafe"])
    out["n_keys"] = out["n_keys"].astype("Int32")
    out["depth"] = out["depth"].astype("Int32")
    out["unsafe"] = out["unsafe"].astype("boolean")
    return out
