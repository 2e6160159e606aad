"""Cleaning expressions and channel families on hand-made values."""

from decimal import Decimal

from pyspark.sql import functions as F

from storepulse.functions.channels import channel_family, long_tokens, match_key


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first()["o"]


def test_channel_families(spark):
    cases = {"Grupo Google": "Google", "Grupo Facebook": "Meta", "Cometa": "Meta", "OFERTAS": "Grupos",
             "Site": "Site", " instagram ": "Meta", "WhatsApp Group": "Grupos"}
    for label, family in cases.items():
        assert _one(spark, channel_family, label) == family, label


def test_match_keys_and_tokens(spark):
    row = spark.createDataFrame([("  Campanha Google  Ads ",)], "v string").select(
        match_key("v").alias("k"), long_tokens(match_key("v")).alias("t")).first()
    assert row["k"] == "campanha google  ads"
    assert row["t"] == ["campanha", "google"]


def test_partition_sizing_grows_with_input():
    from storepulse.session import partition_settings

    small, large = partition_settings(10 ** 6), partition_settings(100 * 2 ** 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert large["spark.sql.shuffle.partitions"] == "30000"
    assert partition_settings(2 * 2 ** 40)["spark.sql.shuffle.partitions"] == str(2 * 2 ** 40 // (128 * 2 ** 20))
    assert large["spark.sql.files.maxPartitionBytes"] == str(128 * 2 ** 20)


def test_months_must_be_well_formed():
    import pytest

    from storepulse.functions.calendar import parse_month

    assert parse_month("2026-12") == ("2026-12-01 00:00:00", "2027-01-01 00:00:00")
    for bad in ("2026-13", "2026-1", "abc", "2026-12-01", ""):
        with pytest.raises(ValueError):
            parse_month(bad)
