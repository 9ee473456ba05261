"""Valuation of snapshot and older-system rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanlens.operators.valuation import hybrid_principal, principal_daily_fx, principal_fixed_fx
from tests.builders import d, snapshot, table

BASE_AMOUNTS = {
    "principal": 100000,
    "overdue": 20000,
    "claim_principal": 3000,
    "revised_principal": -400,
    "revised_rollover": -50,
    "claim_overdue": 6,
    "rollover": 700000,
}


def base_row(deal: int, **changes) -> dict:
    row = snapshot(deal, 10, d(4, 20), 0)
    for part, value in BASE_AMOUNTS.items():
        row[part] = row[f"{part}_eq"] = Decimal(value)
    row.update(changes)
    return row


CASES = [
    ("B1", {}, 8234.56),
    ("B2", {"principal_account": "R"}, 7234.56),
    ("B3", {"revised_rollover_account": "R"}, 1234.56),
    ("B4", {"rollover_account": None}, 1234.56),
    ("B5", {"principal": None, "principal_eq": None}, 7234.56),
    ("B6", {"overdue": None, "overdue_eq": None}, None),
    ("empty account text is missing", {"rollover_account": ""}, 1234.56),
]


@pytest.mark.parametrize("name,changes,expected", CASES)
def test_daily_balance_cases(spark, name, changes, expected):
    snaps = table(spark, "snapshots", [base_row(1, **changes)])
    rates = table(spark, "fx_rates", [])
    got = principal_daily_fx(snaps, rates).first()["balance"]
    assert got == pytest.approx(expected) if expected is not None else got is None


def test_foreign_currency_converts_nominal_amounts(spark):
    snaps = table(spark, "snapshots", [base_row(1, currency_id=840)])
    rates = table(spark, "fx_rates", [(d(4, 20), 840, Decimal("12500"), Decimal("10"))])
    row = principal_daily_fx(snaps, rates).first()
    assert row["used_rate"] is True
    assert row["balance"] == pytest.approx(10293200.00)


def test_local_currency_ignores_any_rate_and_null_rate_falls_back(spark):
    snaps = table(spark, "snapshots", [base_row(1, currency_id=0), base_row(2, currency_id=643)])
    rates = table(
        spark,
        "fx_rates",
        [(d(4, 20), 0, Decimal("5"), Decimal("1")), (d(4, 20), 643, None, Decimal("1"))],
    )
    got = {r["deal_id"]: r for r in principal_daily_fx(snaps, rates).collect()}
    assert got[1]["used_rate"] is False and got[1]["balance"] == pytest.approx(8234.56)
    assert got[2]["used_rate"] is False and got[2]["balance"] == pytest.approx(8234.56)


def test_fixed_date_rate_has_no_local_currency_shortcut(spark):
    snaps = table(spark, "snapshots", [base_row(1, currency_id=0)])
    rates = table(spark, "fx_rates", [(d(4, 30), 0, Decimal("2"), Decimal("1"))])
    got = principal_fixed_fx(snaps, rates, d(4, 30)).first()["balance"]
    assert got == pytest.approx(8234.56 * 2)


def legacy(deal: int, **amounts) -> tuple:
    cols = ["revised_rollover_eq", "rollover_eq", "overdue_eq", "claim_principal_eq", "claim_overdue_eq",
            "rest_eq", "hopeless_eq", "hopeless_overdue_eq"]
    vals = [None if amounts.get(c) is None else Decimal(amounts[c]) for c in cols]
    return (deal, 10, d(4, 14), *vals)


def test_hybrid_before_cutover_uses_older_system(spark):
    snaps = table(spark, "snapshots", [base_row(k, snapshot_date=d(4, 14)) for k in (8, 9, 10, 11)])
    old = table(
        spark,
        "legacy_balances",
        [
            legacy(8, revised_rollover_eq=-500, rollover_eq=10000, overdue_eq=2000,
                   claim_principal_eq=300, claim_overdue_eq=40),
            legacy(9, revised_rollover_eq=0, rest_eq=50000, hopeless_eq=4000, hopeless_overdue_eq=1000),
            legacy(11, revised_rollover_eq=None, rest_eq=50000, hopeless_eq=4000, hopeless_overdue_eq=1000),
        ],
    )
    got = {
        r["deal_id"]: r
        for r in hybrid_principal(snaps, old, table(spark, "fx_rates", []), d(4, 15)).collect()
    }
    assert got[8]["balance"] == pytest.approx(128.40)
    assert got[9]["balance"] == pytest.approx(450.00)
    assert got[10]["balance"] is None
    assert got[11]["balance"] == pytest.approx(450.00)
    assert {r["source"] for r in got.values()} == {"legacy"}


def test_hybrid_from_cutover_uses_snapshot_formula(spark):
    snaps = table(spark, "snapshots", [base_row(1, snapshot_date=d(4, 15))])
    got = hybrid_principal(snaps, table(spark, "legacy_balances", []), table(spark, "fx_rates", []), d(4, 15))
    row = got.first()
    assert row["source"] == "snapshot" and row["balance"] == pytest.approx(8234.56)


def test_zero_base_gives_missing_balance(spark):
    snaps = table(spark, "snapshots", [base_row(1, currency_id=840)])
    rates = table(spark, "fx_rates", [(d(4, 20), 840, Decimal("12500"), Decimal("0"))])
    assert principal_daily_fx(snaps, rates).select(F.col("balance")).first()[0] is None
