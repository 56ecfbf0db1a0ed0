"""Add/retract changelogs and the sets they describe.

A changelog message ``(seq, is_add, word, cnt)`` adds or removes the element
``(word, cnt)`` of a set. Adding a present element or removing an absent one
does nothing, so the last message for an element decides whether it is in
the set, and nothing is ever summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_retractions(changes: DataFrame, element: tuple[str, ...] = ("word", "cnt"),
                      seq: str = "seq", is_add: str = "is_add") -> DataFrame:
    """The elements present after all messages: those whose greatest-``seq``
    message is an add.

    ``max_by`` keeps one value per element, merges partially before the
    shuffle, and spreads over the shuffle by the whole element, so a word
    with many counts is not one hot group."""
    last = changes.groupBy(*element).agg(F.max_by(is_add, seq).alias("_present"))
    return last.where(F.col("_present")).select(*element)
