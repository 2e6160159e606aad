"""Assemble capture records from the extracted pieces of each landed dashboard capture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.config import DEFAULT, FamilyRules
from storepulse.operators import extract as ex
from storepulse.operators.captures import backfill_totals, family_contacts
from storepulse.operators.markup import page_cards
from storepulse.sources.tables import CONTACT_ENTRY, MONEY, SALES_ENTRY

KEY = ex.KEY


def assemble_captures(pages: DataFrame, chart_data: DataFrame, tooltips: DataFrame, payloads: DataFrame,
                      days: int = 7, rules: FamilyRules = DEFAULT.families) -> DataFrame:
    """One capture record per store and run, in the landed ``captures`` layout.

    Revenue comes from the page text and sales and contacts from the page badges;
    channel lists from the preferred source per capture, in first-appearance order.
    Zero sales or revenue totals are back-filled from the sales channels, and the
    Google, Meta and group contacts are summed from the contact channels. A capture
    whose page was not landed carries an error and is set aside by the ingest.
    """
    # Totals are read in each page's own row, so only they are shuffled. A page landed twice counts once.
    first = lambda kind: F.get(F.filter("_cards", lambda c: ex.badge_kinds(c["value"], c["label"])[kind]), F.lit(0))["value"]
    read = pages.select(*KEY, F.xxhash64("html").alias("_copy"), ex.page_revenue(F.col("html")).alias("revenue"),
                        page_cards(F.col("html")).alias("_cards"))
    totals = (read.groupBy(*KEY).agg(F.min(F.struct("_copy", "revenue", first(0).alias("sales"), first(1).alias("contacts"))).alias("_t"))
              .select(*KEY, "_t.revenue", "_t.sales", "_t.contacts", F.lit(True).alias("_page")))
    keys = (pages.select(*KEY).unionByName(chart_data.select(*KEY)).unionByName(tooltips.select(*KEY))
            .unionByName(payloads.select(*KEY)).distinct())
    chosen = ex.prefer_source(chart_data, tooltips, payloads)
    contacts = (chosen.where(F.col("kind") == "contacts").groupBy(*KEY)
                .agg(F.array_sort(F.collect_list(F.struct("position", "label", "contacts"))).alias("_c")))
    sales = (chosen.where(F.col("kind") == "sales").groupBy(*KEY)
             .agg(F.array_sort(F.collect_list(F.struct("position", "label", "sales", "revenue"))).alias("_s")))
    rows = (keys.join(totals, KEY, "left").join(contacts, KEY, "left").join(sales, KEY, "left"))
    zero = F.lit(0).cast("bigint")
    run = F.to_date("collected_at")
    contact_list = F.coalesce(
        F.transform("_c", lambda e: F.struct(e["label"].alias("label"), e["contacts"].alias("contacts"))),
        F.array().cast(T.ArrayType(CONTACT_ENTRY)))
    sales_list = F.coalesce(
        F.transform("_s", lambda e: F.struct(e["label"].alias("label"), e["sales"].alias("sales"),
                                            e["revenue"].alias("revenue"))),
        F.array().cast(T.ArrayType(SALES_ENTRY)))
    assembled = rows.select(
        *KEY, F.date_sub(run, days).alias("period_start"), run.alias("period_end"),
        contact_list.alias("contact_channels"),
        F.coalesce("contacts", zero).alias("contacts"), F.coalesce("sales", zero).alias("sales"),
        F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue"),
        sales_list.alias("sales_channels"),
        F.when(F.col("_page").isNull(), F.lit("dashboard page not captured")).alias("error"))
    assembled = backfill_totals(assembled)
    return assembled.select(
        *KEY, "period_start", "period_end",
        family_contacts("contact_channels", rules.google, rules).alias("google_contacts"),
        family_contacts("contact_channels", rules.meta, rules).alias("meta_contacts"),
        family_contacts("contact_channels", rules.groups, rules).alias("group_contacts"),
        "contacts", "sales", "revenue", "contact_channels", "sales_channels", "error")
