"""Arg-max helpers built from ordered structs.

Picking "the most used X per customer" as ``min(struct(-count, tie keys...))``
inside one aggregate replaces a ``row_number`` window plus a self-join. It keeps
a total order (count descending, then the tie keys ascending, NULL first, text
by code point) and needs no sort of the whole group, so a customer holding a
third of all rows costs no more than any other after partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def best_of(count: Column, *tie_keys: Column) -> Column:
    """Ordered struct whose minimum is the winner: highest count, then smallest keys."""
    fields = [(-count).alias("neg_count")]
    fields += [key.alias(f"k{i}") for i, key in enumerate(tie_keys)]
    return F.struct(*fields)


def argmax(count: Column, *tie_keys: Column) -> Column:
    """Aggregate: the winning ``best_of`` struct of a group."""
    return F.min(best_of(count, *tie_keys))


def argmax_present(pairs: list[tuple[Column, Column]]) -> Column:
    """Row-level arg-max over (count, label) pairs, ignoring zero counts.

    Returns the label with the highest count, ties to the smallest label with
    NULL first, or NULL when every count is 0. ``least`` skips NULL inputs, so a
    label whose count is 0 takes no part.
    """
    candidates = [F.when(c > 0, best_of(c, label)) for c, label in pairs]
    return F.least(*candidates).getField("k0")
