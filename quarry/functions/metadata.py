"""Run metadata packed into ``triggered_by`` and entity-type names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import ustrip

# Keys of the packed run metadata and the output names they decode to.
RUN_METADATA_KEYS = {"session": "session_id", "entity": "entity", "run_type": "run_type",
                     "trigger": "trigger_type", "by": "initiated_by"}
# Entity types a run can name.
KNOWN_ENTITY_TYPES = ("CUSTOMER", "PRODUCT", "SUPPLIER", "EMPLOYEE", "LOCATION",
                      "ACCOUNT", "ASSET", "OTHER")


def decode_run_metadata_field(packed: Column, key: str) -> Column:
    """Value of ``key`` in the packed text: the last 'key:value' part wins,
    text after the first ':'; empty values are null."""
    parts = F.split(packed, r"\|", -1)
    hits = F.filter(parts, lambda p: F.substring_index(p, ":", 1) == F.lit(key))
    hits = F.filter(hits, lambda p: p.contains(":"))
    last = F.try_element_at(hits, F.lit(-1))
    value = F.when(F.size(hits) > 0, F.substring(last, len(key) + 2, 1 << 30))
    return F.when(value != "", value)


def decode_run_metadata(packed: Column) -> dict[str, Column]:
    return {out: decode_run_metadata_field(packed, key) for key, out in RUN_METADATA_KEYS.items()}


def normalize_entity_type(c: Column) -> Column:
    """Strip, upper-case, spaces and '-' to '_'; a known type stays; a known
    type plus one trailing 'S' loses it; otherwise as is; empty is null."""
    s = F.regexp_replace(F.upper(ustrip(c)), r"[ \-]", "_")
    singular = F.regexp_replace(s, "S$", "")
    known = list(KNOWN_ENTITY_TYPES)
    out = (F.when(s.isin(known), s)
           .when(s.endswith("S") & singular.isin(known), singular)
           .otherwise(s))
    return F.when(out != "", out)


def supported_entities(config_json: Column) -> Column:
    """config_json.supported_entities in listed order, stripped, upper-cased,
    blanks dropped; empty array when absent or unparseable."""
    arr = F.from_json(F.get_json_object(config_json, "$.supported_entities"), "array<string>")
    cleaned = F.filter(F.transform(arr, lambda x: F.upper(ustrip(x))),
                       lambda x: x.isNotNull() & (x != ""))
    return F.coalesce(cleaned, F.array().cast("array<string>"))
