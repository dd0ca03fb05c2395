"""Language identification by known words, with a fallback to character n-grams.

Training counts words per language and keeps, for each language, the log
frequency of the most frequent words and of the character n-grams inside
them. A text is scored word by word: a known word adds its log frequencies;
an unseen one is looked up by its longest n-grams first, then by shorter and
shorter ones, and adds the mean of the first length that has any known.

Words are runs of letters, lower-cased. The distinct words of a batch of
texts are scored once each, and every text then adds up table rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Runs of letters; numerals such as ½ or ² are none.
LETTERS = regex.compile(r"\p{L}+")
UNDETERMINED = "und"
MAX_TRAINING_DOCS = 20_000
MAX_WORDS = 20_000
NGRAMS = (5, 4, 3, 2, 1)


@dataclass
class LanguageModel:
    """Per word and per n-gram, one log frequency for each language."""

    languages: list[str]
    words: dict[str, tuple[float, ...]]
    ngrams: dict[str, tuple[float, ...]]

    def score(self, word: str) -> tuple[float, ...]:
        """Log frequencies of a lower-case word, by the longest known units."""
        if (known := self.words.get(word)) is not None:
            return known
        padded = f"<{word}>"
        for length in NGRAMS:
            grams = (padded[i : i + length] for i in range(len(padded) - length + 1))
            if found := [self.ngrams[gram] for gram in grams if gram in self.ngrams]:
                return tuple(sum(column) / len(found) for column in zip(*found, strict=True))
        return (0.0,) * len(self.languages)

    def score_token(self, token: str) -> tuple[float, ...]:
        """Summed log frequencies of a token's words, and how many it has."""
        words = LETTERS.findall(token.lower())
        if len(words) == 1:
            return *self.score(words[0]), 1.0
        return tuple(map(sum, zip(*((*self.score(word), 1.0) for word in words), strict=True))) or (
            (0.0,) * (len(self.languages) + 1)
        )


def _log_frequencies(counts: dict[str, np.ndarray]) -> dict[str, tuple[float, ...]]:
    """Smoothed log relative frequencies, per column."""
    units, table = list(counts), np.array(list(counts.values()), float)
    logs = np.log(table + 0.5) - np.log(table.sum(axis=0) + 0.5 * len(units))
    return dict(zip(units, map(tuple, logs.tolist()), strict=True))


def train_languages(
    docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS, max_words: int = MAX_WORDS
) -> LanguageModel:
    """Learns from ``doc_id, text, lang`` rows; rows without any of them are skipped.

    About ``max_docs`` documents are used, those with the lowest hash of their
    id, and at most ``max_words`` words kept per language, so the model that is
    collected and sent to the tasks is bounded. Without any labelled row
    there are no languages, and every text is undetermined.
    """
    labelled = docs.where("doc_id is not null and text is not null and lang is not null")
    drawn = F.xxhash64("doc_id")
    last = labelled.select(drawn.alias("draw")).orderBy("draw").limit(max_docs).agg(F.max("draw")).first()[0]
    sample = labelled.where(drawn <= F.lit(last)).select("text", "lang")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[tuple[str, str], int] = defaultdict(int)
            for text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for word in LETTERS.findall(text.lower()):
                    counts[lang, word] += 1
            langs, words = zip(*counts, strict=True) if counts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())],
                ["lang", "word", "n"],
            )

    counted = sample.mapInArrow(split, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    common = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    rows = counted.withColumn("rank", F.row_number().over(common)).where(F.col("rank") <= max_words).collect()

    languages = sorted({row["lang"] for row in rows})
    column = {lang: i for i, lang in enumerate(languages)}
    words, ngrams = (defaultdict(lambda: np.zeros(len(languages))) for _ in range(2))
    for row in rows:
        at = column[row["lang"]]
        if row["n"] > 1:
            words[row["word"]][at] += row["n"]
        padded = f"<{row['word']}>"
        for length in NGRAMS:
            for i in range(len(padded) - length + 1):
                ngrams[padded[i : i + length]][at] += row["n"]
    by_length = defaultdict(dict)
    for gram, counts in ngrams.items():
        by_length[len(gram)][gram] = counts
    logs = {gram: log for grams in by_length.values() for gram, log in _log_frequencies(grams).items()}
    return LanguageModel(languages, _log_frequencies(words) if words else {}, logs)


def _best(languages: list[str], logs: np.ndarray, n_words: float) -> tuple[str, float]:
    """The likeliest language and its posterior probability."""
    if not n_words or not languages:
        return UNDETERMINED, 0.0
    return languages[int(logs.argmax())], float(1 / np.exp(logs - logs.max()).sum())


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; the score is the language's posterior probability.

    A text that is null or has no letter is ``und`` with score 0. Repeated rows
    are predicted each on its own; other columns are not looked at. Equal
    scores go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start in range(0, len(batch), 2000):
                rows = batch.slice(start, 2000)
                texts = [(text or "").split() for text in rows.column(1).to_pylist()]
                place: dict[str, int] = {}
                where = [[place.setdefault(token, len(place)) for token in text] for text in texts]
                table = np.array([model.score_token(token) for token in place]).reshape(len(place), len(model.languages) + 1)
                sums = [table[at].sum(axis=0) if at else np.zeros(len(model.languages) + 1) for at in where]
                found = [_best(model.languages, total[:-1], total[-1]) for total in sums]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.array([lang for lang, _ in found], pa.string()),
                        pa.array([score for _, score in found], pa.float64()),
                    ],
                    ["doc_id", "lang_pred", "score"],
                )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
