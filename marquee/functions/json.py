"""JSON texts as VARIANT values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_whole_json(text: Column) -> Column:
    """VARIANT of a text that is exactly one JSON value; null otherwise.

    Spark's own parser stops at the end of the first value and accepts whatever
    follows. Trailing text breaks the value's place inside an object, or makes
    it more than one element of a list.
    """

    def parse(before: str, after: str) -> Column:
        return F.call_function("try_parse_json", F.concat(F.lit(before), text, F.lit(after)))

    elements = F.call_function("try_variant_get", parse("[", "]"), F.lit("$"), F.lit("array<variant>"))
    alone = (F.size(elements) == 1) & parse('{"b":', "}").isNotNull()
    return F.when(alone, F.call_function("try_parse_json", text))
