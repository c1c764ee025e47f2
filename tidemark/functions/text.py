"""String predicates and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_token(c: str | Column, token: str) -> Column:
    """True when the text holds ``token`` anywhere (case-sensitive); NULL text gives false."""
    x = F.col(c) if isinstance(c, str) else c
    return F.coalesce(x, F.lit("")).contains(token)


def title_label(c: str | Column) -> Column:
    """Underscores become spaces and each word is capitalised."""
    x = F.col(c) if isinstance(c, str) else c
    return F.initcap(F.translate(x, "_", " "))
