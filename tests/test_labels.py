"""Bucket, product-group and status labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanlens.functions.labels import (
    bucket_label,
    commercial_type_label,
    dpd_bucket,
    migration_status,
    product_group,
    threshold_labels,
)


def test_threshold_labels_follow_from_thresholds():
    assert threshold_labels() == ["1-30", "31-60", "61-90", "91-120", "121-150", "151-180", "180+"]
    assert threshold_labels((1, 10)) == ["1-9", "9+"]


def test_bucket_of_threshold_and_of_dpd(spark):
    rows = spark.createDataFrame([(1,), (181,), (5,), (None,)], "t int")
    got = rows.select(bucket_label(F.col("t")).alias("b")).collect()
    assert [r.b for r in got] == ["1-30", "180+", None, None]
    dpds = spark.createDataFrame([(0,), (1,), (30,), (31,), (180,), (181,), (999,)], "x int")
    got = [r.b for r in dpds.select(dpd_bucket(F.col("x")).alias("b")).collect()]
    assert got == ["0", "1-30", "1-30", "31-60", "151-180", "180+", "180+"]


@pytest.mark.parametrize(
    "name,kind,group",
    [
        ("Микрозаем", None, "Микрозайм"),
        ("Автокредит", "8", "Автокредит"),
        ("Ипотечный кредит", None, "Ипотека"),
        ("Микрокредит", "8", "Микрокредит (ФЛ)"),
        ("Микрокредит", "11", "Микрокредит ИП"),
        ("Микрокредит", None, "Микрокредит ИП"),
        ("Микрокредит ", "8", "Другие кредиты"),
        ("микрозаем", None, "Другие кредиты"),
        (None, None, "Другие кредиты"),
    ],
)
def test_product_group_rules(spark, name, kind, group):
    df = spark.createDataFrame([(name, kind)], "n string, k string")
    assert df.select(product_group(F.col("n"), F.col("k"))).first()[0] == group


@pytest.mark.parametrize(
    "first,second,status",
    [
        (1, 31, "degraded"),
        (1, None, "cured"),
        (None, 1, "second_period_only"),
        (1, 1, "other"),
        (1, 61, "other"),
        (31, 1, "other"),
    ],
)
def test_migration_status(spark, first, second, status):
    df = spark.createDataFrame([(first, second)], "a int, b int")
    assert df.select(migration_status(F.col("a"), F.col("b"))).first()[0] == status


def test_label_keeps_missing_parts_as_empty_text(spark):
    df = spark.createDataFrame([(12, None), (None, None), (7, "x")], "i int, s string")
    got = [r[0] for r in df.select(commercial_type_label(F.col("i"), F.col("s"))).collect()]
    assert got == ["12-", "-", "7-x"]
