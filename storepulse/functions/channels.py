"""Channel label expressions: family classification and matching keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.config import DEFAULT, FamilyRules
from storepulse.functions.text import strip_ws


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def channel_family(label: Column | str, rules: FamilyRules = DEFAULT.families) -> Column:
    """Family of a raw label: the first rule with a keyword in the lower-case label, else the label.

    So ``Cometa`` is Meta, and unmapped labels keep their case and spaces.
    """
    raw = _col(label)
    low = F.lower(raw)
    expr = None
    for family, keywords in rules.rules:
        hit = reduce(lambda a, b: a | b, [low.contains(k) for k in keywords])
        expr = F.when(hit, F.lit(family)) if expr is None else expr.when(hit, F.lit(family))
    return expr.otherwise(raw)


def match_key(label: Column | str) -> Column:
    """Matching key of a label: white space trimmed at both ends, lower case."""
    return F.lower(strip_ws(_col(label)))


def long_tokens(key: Column | str, min_len: int = 4) -> Column:
    """Tokens of a key split on runs of white space, keeping those of ``min_len`` or more characters."""
    parts = F.split(_col(key), r"(?U)\s+")
    return F.filter(parts, lambda t: F.length(t) >= min_len)
