"""Reading the fleet API's JSON envelopes with Spark's variant functions.

Bodies are parsed once into a VARIANT column; every field is then a cheap
path lookup. A repeated key keeps its last value, which needs
``spark.sql.variant.allowDuplicateKeys``; a bare ``NaN`` (which the JSON
standard does not allow but the API sends) is read as null.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# A bare NaN token as an object value or array element (not inside a string).
_BARE_NAN = r"([:\[,]\s*)NaN(\s*[,\]}])"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Parsing keeps the last of repeated keys only with this session setting;
    it must be set before the DataFrames that parse bodies are built."""
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def parse_body(body) -> Column:
    """The body as a VARIANT, NULL when it is not valid JSON."""
    body = F.col(body) if isinstance(body, str) else body
    # Applied twice so that neighbouring NaN tokens ("[NaN,NaN]") are all caught;
    # skipped for the many bodies that hold no "NaN" at all.
    cleaned = F.regexp_replace(F.regexp_replace(body, _BARE_NAN, "$1null$2"), _BARE_NAN, "$1null$2")
    return F.try_parse_json(F.when(body.contains("NaN"), cleaned).otherwise(body))


def get(v: Column, path: str, type_name: str) -> Column:
    return F.try_variant_get(v, path, type_name)


def is_object(v: Column, path: str = "$") -> Column:
    return F.coalesce(get(v, path, "map<string,variant>").isNotNull(), F.lit(False))


def is_present(v: Column, path: str) -> Column:
    """True when the key exists, even with a JSON null value."""
    return get(v, path, "variant").isNotNull()


DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def number(v: Column, path: str) -> Column:
    """A number or text that spells a decimal number at ``path`` as a double; anything else NULL."""
    item = get(v, path, "variant")
    kind = F.schema_of_variant(item)
    text = F.try_variant_get(item, "$", "string")
    value = F.when((kind != "BOOLEAN") & ((kind != "STRING") | text.rlike(DECIMAL_TEXT)), F.try_variant_get(item, "$", "double"))
    return F.when(F.abs(value) < float("inf"), value)


def first_present_number(v: Column, paths: list[str]) -> Column:
    """The value of the first key present among ``paths``; a present null
    ends the search with NULL."""
    out = F.lit(None).cast("double")
    for p in reversed(paths):
        out = F.when(is_present(v, p), number(v, p)).otherwise(out)
    return out


JSON_TYPES = {dict: "object", list: "list", str: "string", bool: "boolean", float: "number", type(None): "null"}


def _constant(name: str) -> None:
    if name != "NaN":
        raise ValueError(name)


def json_fields(body: str) -> set[tuple[str, str]]:
    """Path and type of every field of a JSON object, at any depth: ``a.b`` is b in a, and
    ``a[]`` an element of the list a. Empty for any other text."""
    try:
        # Whole numbers may have more digits than Python's int reads from text.
        top = json.loads(body, parse_int=float, parse_constant=_constant)
    except (ValueError, RecursionError):
        return set()
    found, todo = set(), [(None, top)] if isinstance(top, dict) else []
    while todo:
        path, value = todo.pop()
        inner = [(k if path is None else f"{path}.{k}", v) for k, v in value.items()] if isinstance(value, dict) else [(path + "[]", v) for v in value]
        found.update((p, JSON_TYPES[type(v)]) for p, v in inner)
        todo += [(p, v) for p, v in inner if isinstance(v, (dict, list))]
    # A key may hold half a surrogate pair, which is no valid text.
    return {(path.encode("utf-8", "replace").decode(), kind) for path, kind in found}
