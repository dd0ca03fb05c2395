"""Decoding landed metadata API answers with Spark's VARIANT type.

A response counts only when its status is 200 and its body is a JSON object;
anything else (a failed call, a null body, invalid or truncated JSON, HTML, a
top-level array) counts as the empty object ``{}``. Defaults apply only to
*absent* keys: a key present with JSON null keeps null. VARIANT keeps that
difference (``variant_get`` gives SQL NULL for an absent key and a variant
null for a JSON null) and keeps JSON types, so a number where a string is
expected is not mistaken for one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.json import parse_whole_json

NO_PLOT = "Plot details not available."
NO_POSTER_LABEL = "No poster available"
NO_PLOT_LABEL = "No plot available"
NO_CAST_LABEL = "No cast available"


def _get(v: Column, path: str, type_: str | None = None) -> Column:
    if type_ is None:
        return F.call_function("variant_get", v, F.lit(path))
    return F.call_function("try_variant_get", v, F.lit(path), F.lit(type_))


def _type(v: Column) -> Column:
    return F.call_function("schema_of_variant", v)


def response_doc(status: Column, body: Column) -> Column:
    """VARIANT of a successful JSON-object body; null stands for ``{}``."""
    v = parse_whole_json(body)
    is_obj = _get(v, "$", "map<string,variant>").isNotNull()
    return F.when((status == 200) & is_obj, v)


def string_field(doc: Column, key: str) -> Column:
    """The value of ``key`` when it is a JSON string, else null."""
    field = _get(doc, f"$.{key}")
    return F.when(_type(field) == "STRING", _get(doc, f"$.{key}", "string"))


def has_field(doc: Column, key: str) -> Column:
    """True when ``doc`` has ``key``, even with a JSON null value; false for ``{}``."""
    return F.coalesce(_get(doc, f"$.{key}").isNotNull(), F.lit(False))


def cast_names(doc: Column) -> Column:
    """Names of the ``cast`` array in payload order; entries without a string
    name are skipped. Null when cast is absent, null or not an array."""
    entries = _get(doc, "$.cast", "array<variant>")
    named = F.filter(entries, lambda e: _type(_get(e, "$.name")) == "STRING")
    return F.transform(named, lambda e: _get(e, "$.name", "string"))


def poster_url(poster_path: Column, base_url: str) -> Column:
    """``base_url`` + path when the path is a non-empty string, else ''."""
    return F.when(F.length(poster_path) > 0, F.concat(F.lit(base_url), poster_path)).otherwise(F.lit(""))


def plot_or_default(has_overview: Column, overview: Column) -> Column:
    """The overview when the key is present (null and '' kept), else the default text."""
    return F.when(has_overview, overview).otherwise(F.lit(NO_PLOT))


def top_cast(names: Column, n: int = 5) -> Column:
    """The first ``n`` names; [] when there are none."""
    return F.coalesce(F.slice(names, 1, n), F.array().cast("array<string>"))


def metadata_url(tmdb_id: Column, endpoint: str = "movie") -> Column:
    """API path of a metadata id without host or key; null for a null id."""
    path = F.concat(F.lit("/movie/"), tmdb_id.cast("string"))
    return path if endpoint == "movie" else F.concat(path, F.lit(f"/{endpoint}"))


def display_fallback(value: Column, label: str) -> Column:
    """A null or empty display text becomes ``label``."""
    return F.coalesce(F.nullif(value, F.lit("")), F.lit(label))
