"""Which snapshot rows the reports cover, and their descriptive attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.config import Scope
from loanlens.functions.labels import commercial_type_label, counterparty_type_text

LOAN = ["deal_id", "site_id"]
LOAN_DAY = ["deal_id", "site_id", "snapshot_date"]


def in_scope(
    snapshots: DataFrame,
    commercial_types: DataFrame,
    scope: Scope,
    start: date | None,
    end: date | None,
) -> DataFrame:
    """Snapshot rows dated ``start..end`` that the reports cover, with their label.

    A missing ``start`` or ``end`` leaves that side of the range open.

    Kept: a listed deal type, a branch that is not excluded (a missing deal
    type or branch fails both tests) and a ``"<id>-<description>"`` label
    without the excluded text. The label column ``commercial_type_label`` is
    added; all snapshot columns are kept. Input copies are not removed here.
    """
    rows = snapshots.filter(
        F.col("deal_type_id").isin(list(scope.deal_types))
        & ~F.col("branch_id").isin(list(scope.excluded_branches))
    )
    if start is not None:
        rows = rows.filter(F.col("snapshot_date") >= F.lit(start))
    if end is not None:
        rows = rows.filter(F.col("snapshot_date") <= F.lit(end))
    types = commercial_types.select("commercial_type_id", "description")
    labelled = rows.join(types, "commercial_type_id", "left").withColumn(
        "commercial_type_label",
        commercial_type_label(F.col("commercial_type_id"), F.col("description")),
    )
    return labelled.filter(~F.col("commercial_type_label").contains(scope.excluded_text)).drop(
        "description"
    )


def eligible_loans(
    snapshots: DataFrame,
    commercial_types: DataFrame,
    scope: Scope,
    start: date,
    end: date,
) -> DataFrame:
    """The in-scope rows of ``start..end`` as key, dpd, scope columns and label."""
    return in_scope(snapshots, commercial_types, scope, start, end).select(
        *LOAN_DAY,
        "dpd",
        "deal_type_id",
        "branch_id",
        "commercial_type_id",
        "commercial_type_label",
    )


def with_request_type(rows: DataFrame, loan_request_dim: DataFrame) -> DataFrame:
    """Add ``request_type_name``: the loan-type name of the deal, by deal id alone."""
    dim = loan_request_dim.select("deal_id", F.col("loan_type_name").alias("request_type_name"))
    return rows.join(dim, "deal_id", "left")


def with_coded_type(rows: DataFrame, loan_requests: DataFrame, loan_types: DataFrame) -> DataFrame:
    """Add ``coded_type_name``: the name of the deal's loan-type code."""
    codes = loan_requests.select("deal_id", "loan_type_code")
    names = loan_types.select("loan_type_code", F.col("loan_type_name").alias("coded_type_name"))
    return rows.join(codes, "deal_id", "left").join(names, "loan_type_code", "left").drop(
        "loan_type_code"
    )


def with_counterparty_type(rows: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Add ``counterparty_type`` (decimal text) of the row's borrower at the row's site.

    Rows without a borrower match nothing. The first join key deals them out by
    deal, so that the shuffle does not send all of a site's to one task.
    """
    types = counterparties.select(
        F.col("counterparty_id").alias("_borrower"),
        F.col("site_id").alias("_site"),
        counterparty_type_text(F.col("counterparty_type_id")).alias("counterparty_type"),
    )
    dealt = F.coalesce("counterparty_id", "deal_id") == F.col("_borrower")
    same = (F.col("counterparty_id") == F.col("_borrower")) & (F.col("site_id") == F.col("_site"))
    return rows.join(types, dealt & same, "left").drop("_borrower", "_site")


def enrich_loans(
    rows: DataFrame,
    loan_request_dim: DataFrame,
    loan_requests: DataFrame,
    loan_types: DataFrame,
    counterparties: DataFrame,
) -> DataFrame:
    """Attach both loan-type names and the counterparty type to in-scope rows."""
    out = with_request_type(rows, loan_request_dim)
    out = with_coded_type(out, loan_requests, loan_types)
    return with_counterparty_type(out, counterparties)
