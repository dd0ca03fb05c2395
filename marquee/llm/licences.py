"""Licence scans: passages compared with licence templates by Dice over word bigrams.

A text's passages are its lines, its paragraphs (separated by blank lines),
the text as a whole, and, wherever a template's rarer bigrams occur, the words
that the template would cover there, also cut or stretched to a paragraph's
start or end. So a notice in the middle of a sentence, a licence between other
paragraphs and a licence file are all found. Case, punctuation and spacing do
not count. Of passages that mostly overlap, the most similar one counts; those
that cannot be more similar than a match around them are not compared.

Most texts are ruled out by one search: a similar passage holds a known share
of a template's bigrams, so it has at least one of any larger selection.

Everything is a column expression, so the scan is one pass over the texts
without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.licence_texts import TEMPLATES

MIN_DICE = 0.8
BLANK_LINES = r"\n ?\n[ \n]*"
FOUND = "array<struct<dice: double, licence: string>>"


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _template(text: str, reach: float) -> tuple[list[str], list[str], list[int], int]:
    """Distinct bigrams, anchors with their places, and the number of words.

    A similar passage lacks less than one bigram for every anchor, so it has an
    anchor. Bigrams that occur once and are long make the rarest anchors.
    """
    words = _words(text)
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
    counts = Counter(pairs)
    needed = math.ceil(len(counts) * reach - 1e-9)
    anchors = sorted(counts, key=lambda pair: (counts[pair] > 1, -len(pair), pair))[: len(counts) - needed + 1]
    first = {pair: i for i, pair in reversed(list(enumerate(pairs)))}
    return sorted(counts), anchors, [first[pair] for pair in anchors], len(words)


def _any_of(phrases: set[str]) -> str:
    """A regular expression for texts that start with one of the phrases, branching letter by letter."""
    if "" in phrases:
        return ""
    rest = defaultdict(set)
    for phrase in phrases:
        rest[phrase[0]].add(phrase[1:])
    branches = [("[ \\n]+" if first == " " else first) + _any_of(rest[first]) for first in sorted(rest)]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _strings(values: list) -> Column:
    return F.split(F.lit("|".join(map(str, values))), r"\|")


def _marks(clean: Column, pattern: str) -> Column:
    """Numbers of words before each match of the pattern, with 0 and the number of all words."""
    parts = F.split(F.translate(F.regexp_replace(clean, pattern, " | "), "\n", " "), " ")

    def places(parts: Column) -> Column:
        at = F.filter(F.transform(parts, lambda part, i: F.when(part == "|", i)), lambda i: i.isNotNull())
        inner = F.transform(at, lambda i, before: i - before)
        return F.array_distinct(F.concat(F.array(F.lit(0)), inner, F.array(F.size(parts) - F.size(at))))

    return _let(F.array_remove(parts, ""), places)


def _span(start: Column, end: Column) -> Column:
    return F.struct(F.greatest(start, F.lit(0)).alias("start"), end.alias("end"))


def _between(marks: Column) -> Column:
    """Spans from each mark to the next."""
    return F.zip_with(F.slice(marks, 1, F.size(marks) - 1), F.slice(marks, 2, F.size(marks)), _span)


def _starts(pairs: Column, template: Column) -> Column:
    """Where in the text the template would start, going by each anchor found there."""
    at = F.transform(pairs, lambda pair, i: F.struct(F.array_position(template["anchors"], pair).cast("int").alias("n"), i.alias("i")))
    starts = F.transform(F.filter(at, lambda a: a["n"] > 0), lambda a: a["i"] - F.element_at(template["places"], a["n"]))
    return F.array_distinct(starts)


def _fitted(starts: Column, blocks: Column, length: Column, reach: float) -> Column:
    """The template's places in the text, with one end moved to each paragraph border within reach."""

    last = F.element_at(blocks, -1)

    def spans(start: Column) -> Column:
        end = start + length
        ends = F.filter(blocks, lambda b: (b - start).between(length * reach, length / reach))
        begins = F.filter(blocks, lambda b: (end - b).between(length * reach, length / reach))
        return F.concat(F.transform(ends, lambda b: _span(start, b)), F.transform(begins, lambda b: _span(b, F.least(end, last))))

    return F.flatten(F.transform(starts, spans))


def _rank(dice: Column, size: Column, licence: Column) -> Column:
    return F.struct(dice.alias("dice"), size.alias("size"), licence.alias("licence"))


def _mostly_covers(o: Column, m: Column) -> Column:
    return 2 * (F.least(o["end"], m["end"]) - F.greatest(o["start"], m["start"])) > m["end"] - m["start"]


def _best(found: Column) -> Column:
    """Matches without those mostly covered by a better one."""

    def beaten(m: Column) -> Column:
        def beats(o: Column) -> Column:
            return _mostly_covers(o, m) & (_rank(o["dice"], o["size"], o["licence"]) > _rank(m["dice"], m["size"], m["licence"]))

        return F.exists(found, beats)

    return F.filter(found, lambda m: ~beaten(m))


def scan_licences(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, min_dice: float = MIN_DICE
) -> DataFrame:
    """``doc_id, matches`` for every row: licence and Dice coefficient of each matching passage.

    ``matches`` is ordered by falling similarity, then licence, without
    repeats, and empty for a text without a licence, an empty text or a null
    one. Repeated rows are scanned each on its own; other columns are ignored.
    """
    # Dice >= d needs sizes a and b with a / b between d / (2 - d) and its inverse
    reach = min_dice / (2 - min_dice)
    known = [(licence, *_template(text, reach)) for licence, text in templates]
    table = F.array(
        *(
            F.struct(
                F.lit(licence).alias("licence"),
                _strings(bigrams).alias("bigrams"),
                _strings(anchors).alias("anchors"),
                _strings(places).cast("array<int>").alias("places"),
                F.lit(length).alias("length"),
            )
            for licence, bigrams, anchors, places, length in known
        )
    )
    anywhere = r"(?:^|[ \n])" + _any_of({anchor for _, _, anchors, _, _ in known for anchor in anchors})

    def compare(pairs: Column, spans: Column, template: Column) -> Column:
        theirs = F.size(template["bigrams"])

        def match(span: Column) -> Column:
            def dice(passage: Column) -> Column:
                ours = F.size(passage)
                shared = F.size(F.array_intersect(passage, template["bigrams"]))
                return F.struct(
                    F.when(ours.between(theirs * reach, theirs / reach), 2 * shared / (ours + theirs)).alias("dice"),
                    theirs.alias("size"),
                    template["licence"].alias("licence"),
                    span["start"].alias("start"),
                    span["end"].alias("end"),
                )

            words = F.greatest(span["end"] - span["start"] - 1, F.lit(0))
            return _let(F.array_distinct(F.slice(pairs, span["start"] + 1, words)), dice)

        worth = F.filter(F.array_distinct(spans), lambda s: s["end"] - s["start"] > theirs * reach)
        return F.filter(F.transform(worth, match), lambda m: m["dice"] >= min_dice)

    def unsettled(spans: Column, leaders: Column, near: Column) -> Column:
        """The spans that may still be more similar than every match that mostly covers them."""
        theirs = F.size(near["template"]["bigrams"])
        # a passage shares no more with the template than the whole text does, and has at least what it shares
        most = _rank(2 * near["shared"] / (near["shared"] + theirs), theirs, near["template"]["licence"])

        def settled(span: Column) -> Column:
            return F.exists(leaders, lambda o: _mostly_covers(o, span) & (_rank(o["dice"], o["size"], o["licence"]) >= most))

        return F.filter(spans, lambda span: ~settled(span))

    def scan(clean: Column) -> Column:
        words = F.array_remove(F.split(F.translate(clean, "\n", " "), " "), "")
        pairs = _let(
            words, lambda w: F.zip_with(F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b))
        )

        def possible(pairs: Column) -> Column:
            def measured(template: Column) -> Column:
                return F.struct(template.alias("template"), F.size(F.array_intersect(template["bigrams"], pairs)).alias("shared"))

            def least(template: Column) -> Column:
                return F.size(template["bigrams"]) * reach - 1e-9

            near = F.transform(F.filter(table, lambda template: F.size(pairs) >= least(template)), measured)
            near = F.filter(near, lambda n: n["shared"] >= least(n["template"]))
            return F.transform(
                near, lambda n: F.struct(n["template"].alias("template"), n["shared"].alias("shared"), _starts(pairs, n["template"]).alias("starts"))
            )

        def matches(pairs: Column, near: Column) -> Column:
            def as_placed(n: Column) -> Column:
                length, last = n["template"]["length"], F.size(pairs) + 1
                spans = F.transform(n["starts"], lambda start: _span(start, F.least(start + length, last)))
                return compare(pairs, spans, n["template"])

            def others(leaders: Column, blocks: Column) -> Column:
                whole = F.array(_span(F.lit(0), F.size(pairs) + 1))
                passages = F.concat(whole, _between(blocks), _between(_marks(clean, "\n")))

                def of_template(passages: Column, n: Column) -> Column:
                    spans = F.concat(passages, _fitted(n["starts"], blocks, n["template"]["length"], reach))
                    return compare(pairs, unsettled(spans, leaders, n), n["template"])

                return _let(passages, lambda p: F.flatten(F.transform(near, lambda n: of_template(p, n))))

            def all_matches(leaders: Column) -> Column:
                return F.concat(leaders, _let(_marks(clean, BLANK_LINES), lambda blocks: others(leaders, blocks)))

            placed = _let(F.flatten(F.transform(near, as_placed)), _best)
            found = _let(_let(placed, all_matches), _best)
            return F.transform(found, lambda m: F.struct(m["dice"].alias("dice"), m["licence"].alias("licence")))

        def search(pairs: Column) -> Column:
            return _let(possible(pairs), lambda near: F.when(F.size(near) > 0, matches(pairs, near)))

        return _let(pairs, search)

    # letters, digits and line ends stay; all else is one space
    clean = F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}\n]+", " ")
    found = _let(clean, lambda text: F.when(text.rlike(anywhere), scan(text)))
    found = F.coalesce(found, F.array().cast(FOUND))
    return docs.select("doc_id", F.sort_array(F.array_distinct(found), asc=False).alias("matches"))


def licence_report(docs: DataFrame) -> DataFrame:
    """Each document's most similar licence (null if none), its Dice coefficient, and all licences found."""
    best = F.try_element_at("matches", F.lit(1))
    return scan_licences(docs).select(
        "doc_id",
        best["licence"].alias("licence"),
        best["dice"].alias("dice"),
        F.array_sort(F.array_distinct("matches.licence")).alias("licences"),
    )
