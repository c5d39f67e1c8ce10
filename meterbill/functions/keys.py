"""Matching of ids, names, locations and categories.

Billing keys are compared ignoring case and trailing spaces, so every join and
filter on such a key uses the folded form below.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(col: str | Column) -> Column:
    """Lower-case a key and drop its trailing spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def fold_values(values: Iterable[str]) -> list[str]:
    """Fold Python-side literals the same way as :func:`fold`."""
    return [v.rstrip(" ").lower() for v in values]


def contains_any(text: Column, words: Iterable[str]) -> Column:
    """True when ``text`` contains any of ``words`` as a substring, case ignored.

    NULL text gives NULL, so a negated test also drops the row.
    """
    lowered = F.lower(text)
    cond = F.lit(False)
    for word in words:
        cond = cond | lowered.contains(word.lower())
    return cond


def first_matching_word(text: Column, words: Iterable[str]) -> Column:
    """The first of ``words`` (in list order) found in ``text``, in lower case."""
    lowered = F.lower(text)
    expr = None
    for word in words:
        w = word.lower()
        expr = F.when(lowered.contains(w), F.lit(w)) if expr is None else expr.when(lowered.contains(w), F.lit(w))
    return expr if expr is not None else F.lit(None).cast("string")
