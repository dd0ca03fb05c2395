"""Genre strings: stored pipe-separated, shown comma-separated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_genres(genres: Column) -> Column:
    """Pieces of a pipe-separated string, empty pieces kept; null stays null.

    ``split`` takes a regular expression, so the pipe is escaped, and limit -1
    keeps a trailing empty piece (``'War|'`` gives ``['War', '']``).
    """
    return F.split(genres, r"\|", -1)


def join_labels(labels: Column, sep: str = ", ") -> Column:
    """Pieces joined for display (``['Drama', 'War']`` gives ``'Drama, War'``)."""
    return F.array_join(labels, sep)


def genres_label(genres: Column) -> Column:
    """Display label of a stored genres string; null stays null."""
    return join_labels(split_genres(genres))
