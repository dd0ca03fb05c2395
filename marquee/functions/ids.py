"""Movie ids typed by people into URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# first white-space separated token, only when it is all ASCII digits
_FIRST_DIGIT_TOKEN = r"^\s*([0-9]+)(?:\s|$)"


def normalize_movie_id(raw: Column) -> Column:
    """BIGINT id from the first token of ``raw``, or null.

    The token must be ASCII digits only (leading zeros allowed) and fit a
    signed 64-bit integer; signs, decimals, letters, other digit scripts and
    overflow give null. Text after the first token is ignored.
    """
    digits = F.regexp_extract(raw, _FIRST_DIGIT_TOKEN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))
