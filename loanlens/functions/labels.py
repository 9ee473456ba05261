"""Column expressions that label loans: scope label, buckets, product groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.config import DEFAULT_THRESHOLDS


def commercial_type_label(type_id: Column, description: Column) -> Column:
    """``"<id>-<description>"``, a missing id or description reading as empty text."""
    return F.concat(
        F.coalesce(type_id.cast("string"), F.lit("")),
        F.lit("-"),
        F.coalesce(description, F.lit("")),
    )


def threshold_labels(thresholds: Sequence[int] = DEFAULT_THRESHOLDS) -> list[str]:
    """Bucket names: each threshold up to the day before the next one, the last open-ended.

    The default thresholds give 1-30, 31-60, 61-90, 91-120, 121-150, 151-180 and
    180+ (the last one meaning 181 days or more).
    """
    names = [f"{low}-{high - 1}" for low, high in zip(thresholds, thresholds[1:])]
    return names + [f"{thresholds[-1] - 1}+"]


def bucket_label(threshold: Column, thresholds: Sequence[int] = DEFAULT_THRESHOLDS) -> Column:
    """Bucket name of an entered threshold; a missing or unknown threshold stays missing."""
    expr = None
    for value, name in zip(thresholds, threshold_labels(thresholds)):
        expr = (F.when if expr is None else expr.when)(threshold == value, F.lit(name))
    return expr


def dpd_bucket(dpd: Column, thresholds: Sequence[int] = DEFAULT_THRESHOLDS) -> Column:
    """Bucket of a days-past-due value: ``"0"`` below the first threshold, then the named buckets."""
    names = threshold_labels(thresholds)
    expr = F.when(dpd < thresholds[0], F.lit("0"))
    for nxt, name in zip(thresholds[1:], names):
        expr = expr.when(dpd < nxt, F.lit(name))
    return expr.when(dpd.isNotNull(), F.lit(names[-1]))


def dpd_bucket_names(thresholds: Sequence[int] = DEFAULT_THRESHOLDS) -> list[str]:
    return ["0", *threshold_labels(thresholds)]


# Product groups from the loan-type name (exact text), first match wins:
# microloan, auto loan, mortgage, then microcredit split by counterparty
# type ('8' individual, anything else sole trader), then everything else.
MICROLOAN_TYPE, MICROLOAN_GROUP = "Микрозаем", "Микрозайм"
AUTO_TYPE, AUTO_GROUP = "Автокредит", "Автокредит"
MORTGAGE_TYPE, MORTGAGE_GROUP = "Ипотечный кредит", "Ипотека"
MICROCREDIT_TYPE = "Микрокредит"
MICROCREDIT_INDIVIDUAL_GROUP = "Микрокредит (ФЛ)"
MICROCREDIT_SOLE_TRADER_GROUP = "Микрокредит ИП"
OTHER_GROUP = "Другие кредиты"
INDIVIDUAL_COUNTERPARTY = "8"


def product_group(loan_type_name: Column, counterparty_type: Column) -> Column:
    """One of six product groups from a loan-type name and counterparty type."""
    return (
        F.when(loan_type_name == MICROLOAN_TYPE, F.lit(MICROLOAN_GROUP))
        .when(loan_type_name == AUTO_TYPE, F.lit(AUTO_GROUP))
        .when(loan_type_name == MORTGAGE_TYPE, F.lit(MORTGAGE_GROUP))
        .when(
            (loan_type_name == MICROCREDIT_TYPE) & (counterparty_type == INDIVIDUAL_COUNTERPARTY),
            F.lit(MICROCREDIT_INDIVIDUAL_GROUP),
        )
        .when(loan_type_name == MICROCREDIT_TYPE, F.lit(MICROCREDIT_SOLE_TRADER_GROUP))
        .otherwise(F.lit(OTHER_GROUP))
    )


DEGRADED, CURED, SECOND_PERIOD_ONLY, OTHER = "degraded", "cured", "second_period_only", "other"


def migration_status(first: Column, second: Column, step: int = 30) -> Column:
    """Compare the peak thresholds of two periods, first match wins.

    Exactly one bucket worse is degraded; no entry in the second period is
    cured; an entry only in the second period is second_period_only; anything
    else (same, lower or a jump of two buckets) is other.
    """
    return (
        F.when(first.isNotNull() & (second == first + step), F.lit(DEGRADED))
        .when(first.isNotNull() & second.isNull(), F.lit(CURED))
        .when(first.isNull() & second.isNotNull(), F.lit(SECOND_PERIOD_ONLY))
        .otherwise(F.lit(OTHER))
    )


def counterparty_type_text(type_id: Column) -> Column:
    """Counterparty type id as decimal text with no spaces (``"8"``)."""
    return F.trim(type_id.cast("long").cast("string"))


def crossed_thresholds(prev: Column, current: Column, thresholds: Sequence[int] = DEFAULT_THRESHOLDS) -> Column:
    """Array holding, per threshold ``t``, ``t`` if ``prev < t <= current`` else missing.

    Built from plain conditionals (not a higher-order array function) so it
    stays inside generated code; explode it and drop the missing entries to
    get one row per crossed threshold.
    """
    return F.array(*[F.when((prev < t) & (current >= t), F.lit(t)) for t in thresholds])


def highest_crossed(prev: Column, current: Column, thresholds: Sequence[int] = DEFAULT_THRESHOLDS) -> Column:
    """The highest threshold ``t`` with ``prev < t <= current``, missing when none."""
    return F.greatest(*[F.when((prev < t) & (current >= t), F.lit(t)) for t in thresholds])
