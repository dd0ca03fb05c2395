"""Request bodies and typed ids against plain-Python decoding of random inputs."""

from __future__ import annotations

import json
import random

from marquee.plans.details import normalize_requests


def python_parse(body):
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return None, "invalid JSON"
    arr = doc.get("liked_movies")
    ints = [x for x in arr if type(x) is int and -(2**63) <= x < 2**63] if isinstance(arr, list) else []
    return (ints, None) if ints else (None, "liked_movies is required")


def _element(rng):
    return rng.choice([
        rng.randint(0, 10**6), -rng.randint(1, 99), 2**63 - 1, 2**64, str(rng.randint(0, 99)), None, True, 1.5,
        [1, 2], {"id": 3}, rng.randint(2**32, 2**40),
    ])


def _body(rng):
    kind = rng.randrange(9)
    if kind == 0:
        return None
    if kind == 1:
        return json.dumps({"liked_movies": [_element(rng) for _ in range(rng.randint(0, 6))]})[:-rng.randint(1, 5)]
    if kind == 2:
        return json.dumps([rng.randint(0, 9)])
    if kind == 3:
        return json.dumps({"liked_movies": rng.choice([None, "12", 12, {}, []])})
    if kind == 4:
        return json.dumps({"other": 1})
    doc = {"liked_movies": [_element(rng) for _ in range(rng.randint(0, 8))]}
    if rng.random() < 0.5:
        doc["client"] = "web"
    return json.dumps(doc, indent=rng.choice([None, 1, 2]))


def python_movie_id(ref):
    if ref is None:
        return None
    parts = ref.split()
    if not parts:
        return None
    tok = parts[0]
    if not all("0" <= c <= "9" for c in tok):
        return None
    v = int(tok)
    return v if v < 2**63 else None


def test_movie_ids_match_python(spark):
    rng = random.Random(8)
    pieces = ["12", "0012", "-3", "+4", "1.0", "x", "１２", "9223372036854775807", "9223372036854775808", "", "7a"]
    spaces = [" ", "  ", "\t", "\n", " \t "]
    refs = [None] + [
        rng.choice(["", *spaces]) + rng.choice(pieces) + rng.choice(["", *spaces]) + rng.choice(["", "x", "5"])
        for _ in range(300)
    ]
    df = spark.createDataFrame(list(enumerate(refs)), "request_id bigint, movie_ref string")
    got = {r["request_id"]: r["movieId"] for r in normalize_requests(df).collect()}
    for i, ref in enumerate(refs):
        assert got[i] == python_movie_id(ref), repr(ref)
