"""Channel reconciliation: pair each capture's contact channels with its sales channels.

Both channel lists of a capture live in the capture's row, so matching is done
with higher-order array functions inside the row: no join, no shuffle, and no
candidate pairs are ever materialised as rows.

Rules, per capture:

1. Sales entries are keyed by their trimmed lower-case label; entries with one key
   keep the last entry's figures at the first entry's position.
2. A contact entry takes the sales entry with the same key; failing that, the
   first sales entry (in list order) having a token of 4+ characters that is a
   substring of the contact key; failing that, sales and revenue 0.
3. Every raw sales entry whose key equals no contact key is also emitted, with 0
   contacts, so a fuzzy-matched entry is counted twice. With ``single_count``
   each sales entry goes to one row only: the first contact that matched it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.channels import long_tokens, match_key
from storepulse.sources.tables import MONEY


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def _money(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast(MONEY)).cast(MONEY)


def _row(channel: Column, contacts: Column, sales: Column, revenue: Column) -> Column:
    return F.struct(channel.alias("channel"), F.coalesce(contacts, _zero()).alias("contacts"),
                    F.coalesce(sales, _zero()).alias("sales"), _money(revenue).alias("revenue"))


def deduped_sales(sales: Column) -> Column:
    """Sales entries keyed by match key: first-position order, last entry's figures, key tokens."""
    keys = F.array_distinct(F.filter(F.transform(sales, lambda s: match_key(s["label"])), lambda k: k.isNotNull()))
    return F.transform(keys, lambda k: F.struct(
        k.alias("key"), long_tokens(k).alias("tokens"),
        F.try_element_at(F.filter(sales, lambda s: match_key(s["label"]) == k), F.lit(-1)).alias("last")))


def match_index(contact_key: Column, dedup: Column) -> Column:
    """1-based index of the matching deduped sales entry: exact key first, then token match; 0 for none."""
    exact = F.array_position(F.transform(dedup, lambda d: d["key"]), contact_key)
    fuzzy = F.array_position(
        F.transform(dedup, lambda d: F.coalesce(F.exists(d["tokens"], lambda t: F.instr(contact_key, t) > 0),
                                                F.lit(False))),
        F.lit(True))
    return F.when(exact > 0, exact).otherwise(F.coalesce(fuzzy, F.lit(0).cast("bigint"))).cast("int")


def reconciled_rows(contacts: Column, sales: Column, single_count: bool = False) -> Column:
    """The channel rows of one capture as an array of (channel, contacts, sales, revenue)."""
    dedup = deduped_sales(sales)
    ckeys = F.transform(contacts, lambda c: match_key(c["label"]))
    idx = F.transform(contacts, lambda c: match_index(match_key(c["label"]), dedup))
    if single_count:
        idx = F.transform(idx, lambda m, i: F.when(
            (m > 0) & ~F.array_contains(F.slice(idx, 1, i), m), m).otherwise(F.lit(0)))
    pairs = F.arrays_zip(contacts.alias("c"), idx.alias("m"))
    contact_rows = F.transform(pairs, lambda p: _row(
        p["c"]["label"], p["c"]["contacts"],
        F.when(p["m"] > 0, F.try_element_at(dedup, p["m"])["last"]["sales"]),
        F.when(p["m"] > 0, F.try_element_at(dedup, p["m"])["last"]["revenue"])))
    known = F.filter(ckeys, lambda k: k.isNotNull())
    if single_count:
        taken = F.transform(F.filter(idx, lambda m: m > 0), lambda m: F.try_element_at(dedup, m)["key"])
        known = F.concat(known, taken)
    sales_only = F.transform(
        F.filter(sales, lambda s: F.coalesce(~F.array_contains(known, match_key(s["label"])), F.lit(False))),
        lambda s: _row(s["label"], _zero(), s["sales"], s["revenue"]))
    return F.concat(contact_rows, sales_only)


def reconcile_channels(captures: DataFrame, single_count: bool = False,
                       keys: tuple[str, ...] = ("store_name", "collected_at")) -> DataFrame:
    """One row per emitted channel entry of each capture (repeats kept)."""
    rows = captures.select(*keys, F.posexplode(
        reconciled_rows(F.col("contact_channels"), F.col("sales_channels"), single_count)).alias("position", "r"))
    return rows.select(*keys, "position", "r.channel", "r.contacts", "r.sales", "r.revenue")
