"""Positions of pattern matches, with built-in functions only.

Matches are fenced in by a control character and the text is split there: the
parts at odd places are the matches, and the lengths of the parts before one
say where it starts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FENCE, SUBSTITUTE = "\x01", "\x02"


def parts(text: Column, pattern: str) -> Column:
    """The text cut before and after each leftmost, non-overlapping match of ``pattern``.

    Places 1, 3, 5... (from 0) hold the matches. Null counts as empty. A text
    that itself has the fencing character keeps its length; that character
    comes back as another control character.
    """
    clean = F.replace(F.coalesce(text, F.lit("")), F.lit(FENCE), F.lit(SUBSTITUTE))
    return F.split(F.regexp_replace(clean, f"(?:{pattern})", f"{FENCE}$0{FENCE}"), FENCE)


def measured(cut: Column) -> Column:
    """``parts`` as structs of ``length`` (code points) and ``match`` (null between matches); null without any match."""
    return F.when(F.size(cut) > 1, F.transform(cut, lambda part, place: F.struct(
        F.length(part).cast("long").alias("length"), F.when(place % 2 == 1, part).alias("match"))))
