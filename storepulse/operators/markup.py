"""Tree walks that column expressions cannot express: page badges and JSON of unknown shape.

Both run as Arrow-batched pandas UDFs, one small parse per row on the
executors; Spark still partitions the rows, and the results are exploded back
into ordinary rows for the aggregates that follow.
"""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.operators.extract import KEY, scan_payloads

_LARGEST = 2 ** 63 - 1

BADGE = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("value", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("card", T.StringType()),
])
FOUND = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
])

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_DIGITS = re.compile(r"[0-9]+")


class _Node:
    __slots__ = ("parent", "kids", "parts")

    def __init__(self, parent: "_Node | None"):
        self.parent = parent
        self.kids: list[_Node] = []
        self.parts: list[object] = []   # text pieces and child nodes, in document order

    def text(self) -> str:
        out: list[str] = []
        stack: list[object] = [self]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                out.append(item)
            else:
                stack.extend(reversed(item.parts))
        return "".join(out)


class _TreeBuilder(HTMLParser):
    """Builds a light element tree; unclosed tags are closed by their ancestors' end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node(None)
        self.open: list[tuple[str, _Node]] = []
        self.order: list[_Node] = []

    def _current(self) -> _Node:
        return self.open[-1][1] if self.open else self.root

    def handle_starttag(self, tag, attrs):
        parent = self._current()
        node = _Node(parent)
        parent.kids.append(node)
        parent.parts.append(node)
        self.order.append(node)
        if tag not in _VOID:
            self.open.append((tag, node))

    def handle_startendtag(self, tag, attrs):
        parent = self._current()
        node = _Node(parent)
        parent.kids.append(node)
        parent.parts.append(node)
        self.order.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self._current().parts.append(data)


def _first_non_first_child(node: _Node) -> _Node | None:
    """The first descendant, in document order, that is not its parent's first element child."""
    stack = list(reversed(node.kids))
    while stack:
        cur = stack.pop()
        if cur.parent is not None and cur.parent.kids and cur.parent.kids[0] is not cur:
            return cur
        stack.extend(reversed(cur.kids))
    return None


def page_badges(html: str | None) -> list[dict]:
    """Every all-digit leaf element of a page with its nearby label, in document order.

    The label is the trimmed text of the first descendant of the leaf's parent that
    is not a first child; when that is empty, the grandparent's text with the first
    occurrence of the number removed. ``card`` is the parent's text without the number.
    A number too long for a bigint has no value.
    """
    if not html:
        return []
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    found = []
    for node in builder.order:
        if node.kids:
            continue
        digits = node.text().strip()
        if not _DIGITS.fullmatch(digits):
            continue
        parent = node.parent
        label = card = ""
        if parent is not None and parent is not builder.root:
            card = parent.text().replace(digits, "", 1).strip()
            near = _first_non_first_child(parent)
            label = near.text().strip() if near is not None else ""
            if not label:
                grand = parent.parent
                if grand is not None and grand is not builder.root:
                    label = grand.text().strip().replace(digits, "", 1).strip()
        value = int(digits) if len(digits.lstrip("0")) <= 19 and int(digits) <= _LARGEST else None
        found.append({"position": len(found), "value": value, "label": label, "card": card})
    return found


@F.pandas_udf(T.ArrayType(BADGE))
def _badges_udf(html: pd.Series) -> pd.Series:
    return html.map(page_badges)


def extract_badges(pages: DataFrame) -> DataFrame:
    """One row per badge of each page: position, value and label."""
    return (pages.select(*KEY, F.explode(_badges_udf(F.col("html"))).alias("b"))
            .select(*KEY, "b.position", "b.value", "b.label"))


def page_cards(html: Column) -> Column:
    """The badges of a page as an array; one whose label is a mere number is labelled by the text of its card."""
    return F.transform(_badges_udf(html), lambda b: F.struct(
        b["value"].alias("value"), F.when(b["label"].rlike("^[0-9]+$"), b["card"]).otherwise(b["label"]).alias("label")))


def _is_number(x: object) -> bool:
    return isinstance(x, (int, float))


class _Discard(Exception):
    """A conversion failed: the whole payload yields nothing."""


def _number(x: object) -> float:
    try:
        return float(x)
    except (TypeError, ValueError, OverflowError) as err:
        raise _Discard from err


def _lookup(item: object, key: str, default: object = 0) -> object:
    if not isinstance(item, dict):
        raise _Discard
    return item.get(key, default)


def _finds_in_list(items: list) -> list[tuple[str, int, float]]:
    """Label, quantity and revenue of a list of records, when its first record looks like sales."""
    head = items[0]
    text_keys = [k for k, v in head.items() if isinstance(v, str) and len(v) > 2]
    num_keys = [k for k, v in head.items() if _is_number(v)]
    if not text_keys or len(num_keys) < 2:
        return []
    sums = {k: sum(_number(_lookup(i, k)) for i in items) for k in num_keys}
    best = max(sums.values())
    revenue_key = next(k for k in num_keys if sums[k] == best)
    quantity_key = next(k for k in num_keys if k != revenue_key)
    n = len(items)
    if not sums[revenue_key] / n > (sums[quantity_key] / n) * 5:
        return []
    label_key = text_keys[0]
    out = []
    for item in items:
        label = str(_lookup(item, label_key, ""))
        revenue = _number(_lookup(item, revenue_key))
        if label and revenue > 0:
            qty = _lookup(item, quantity_key)
            try:
                quantity = int(qty)
            except (TypeError, ValueError, OverflowError) as err:
                raise _Discard from err
            out.append((label, quantity, revenue))
    return out


def discover_arrays(body: str | None, max_depth: int = 8) -> list[dict]:
    """Label, quantity and revenue records found anywhere in a JSON document of unknown shape.

    Lists are visited at depths 0 to ``max_depth`` in key order as written. A later
    or deeper find for a label replaces an earlier one but keeps its first place;
    any conversion error discards the whole document.
    """
    try:
        doc = json.loads(body) if body else None
    except (ValueError, RecursionError):  # unreadable, or nested too deeply to read
        return []
    merged: dict[str, tuple[int, float]] = {}
    pending: list[tuple[object, int]] = [(doc, 0)]
    try:
        while pending:
            node, depth = pending.pop()
            if depth > max_depth or not node:
                continue
            if isinstance(node, list) and len(node) >= 2 and isinstance(node[0], dict):
                for label, qty, rev in _finds_in_list(node):
                    merged[label] = (qty, rev)
            children = node.values() if isinstance(node, dict) else (
                [x for x in node if isinstance(x, (dict, list))] if isinstance(node, list) else [])
            pending.extend((child, depth + 1) for child in reversed(list(children)))
    except _Discard:
        return []
    return [{"label": k, "quantity": q, "revenue": r} for k, (q, r) in merged.items()]


@F.pandas_udf(T.ArrayType(FOUND))
def _discover_udf(body: pd.Series) -> pd.Series:
    return body.map(discover_arrays)


def discover_sales_arrays(payloads: DataFrame) -> DataFrame:
    """Per generic payload, the channel records found in its JSON."""
    generic = scan_payloads(payloads).where(F.col("kind") == "generic")
    return (generic.select(*KEY, "seq", F.explode(_discover_udf(F.col("body"))).alias("f"))
            .select(*KEY, "seq", "f.label", "f.quantity", "f.revenue"))
