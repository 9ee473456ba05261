"""Small hand-built input tables for golden cases."""

from __future__ import annotations

import os
import tempfile
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from loanlens.sources.tables import SCHEMAS

# Commercial types used by the cases: 2 is an ordinary type, 7 a collateral sale.
COMMERCIAL_TYPES = [(2, "Сельское хозяйство кредит, программа 26"), (7, "Реализация залога")]


def d(month: int, day: int) -> date:
    return date(2026, month, day)


def snapshot(deal: int, site: int, day: date, dpd: int | None, major: float = 1000.0, **kw) -> dict:
    """A snapshot row valued at ``major`` local units (all in the principal part)."""
    minor = Decimal(round(major * 100))
    row = dict.fromkeys(SCHEMAS["snapshots"].fieldNames())
    row.update(
        deal_id=deal,
        site_id=site,
        snapshot_date=day,
        dpd=dpd,
        deal_type_id=355,
        deal_no=f"N-{deal}",
        counterparty_id=deal * 10,
        counterparty_name=f"Borrower {deal}",
        branch_id=5,
        branch_name="Branch 5",
        commercial_type_id=2,
        currency_id=0,
        principal_account="P",
        rollover_account="R",
        revised_rollover_account="V",
    )
    for part in ("overdue", "claim_principal", "revised_principal", "revised_rollover", "claim_overdue", "rollover"):
        row[part] = row[f"{part}_eq"] = Decimal(0)
    row["principal"] = row["principal_eq"] = minor
    row.update(kw)
    return row


def table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    schema = SCHEMAS[name]
    if rows and isinstance(rows[0], dict):
        rows = [tuple(r[f] for f in schema.fieldNames()) for r in rows]
    return spark.createDataFrame(rows, schema)


def tables(spark: SparkSession, **given) -> dict[str, DataFrame]:
    """All nine tables, empty unless given; commercial types default to the two above."""
    given.setdefault("commercial_types", COMMERCIAL_TYPES)
    return {name: table(spark, name, given.get(name, [])) for name in SCHEMAS}


def saved(given: dict[str, DataFrame]) -> str:
    """The tables written into a new folder, as the jobs read them."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name, rows in given.items():
        rows.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
