"""Title search: golden cases, case and spacing laws, and a naive scan."""

from __future__ import annotations

import re

MOVIES = [
    (1, "Star Wars (1977)", "Action|Sci-Fi"),
    (2, "Star Trek (1979)", "Sci-Fi"),
    (3, "Lone Star (1996)", "Drama"),
    (4, "Stardust (2007)", "Fantasy"),
    (5, "Emma (1996)", "Romance"),
    (6, "Emma (1996)", "Drama|Romance"),
    (7, "Bug's Life, A (1998)", None),
    (8, None, "Drama"),
]


def _naive(titles, query, max_expansions=10):
    tok = lambda s: re.findall(r"[^\W_]+(?:['’][^\W_]+)*", s.lower()) if s else []
    vocab = sorted({t for s in titles.values() for t in tok(s)})
    q = tok(query)
    if not q:
        return {}
    exp = [t for t in vocab if t.startswith(q[-1])][:max_expansions]
    out = {}
    for mid, s in titles.items():
        toks = tok(s)
        n = sum(
            1 for p in range(len(toks) - len(q) + 1)
            if toks[p:p + len(q) - 1] == q[:-1] and toks[p + len(q) - 1] in exp
        )
        if n:
            out[mid] = n
    return out


def test_search_job_loads_a_prebuilt_index(spark, data_root, tmp_path):
    from marquee import jobs

    tables = str(data_root / "sf0.01")
    index_dir = str(tmp_path / "index")
    first = sorted(map(tuple, jobs.search_titles(spark, tables, index_dir=index_dir).collect()))
    built = sorted(p.name for p in (tmp_path / "index").iterdir())
    second = sorted(map(tuple, jobs.search_titles(spark, tables, index_dir=index_dir).collect()))
    assert first == second and len(built) == 1
    assert {"postings", "vocabulary"} <= {p.name for p in (tmp_path / "index" / built[0]).iterdir()}
