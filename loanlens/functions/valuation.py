"""Column expressions that value a loan's outstanding principal.

Amounts are summed exactly as decimal integers in minor units; the sum is
then converted in double precision. Spark's decimal typing would cap the
scale of ``amount * rate / base`` at six places (the product already needs
more than 38 digits of precision), which loses more than double precision
does when balances are later subtracted from each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from loanlens.sources.tables import MONEY

# Type of every computed balance in local major units.
BALANCE = DoubleType()



def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def _major(minor: Column) -> Column:
    """Minor units (exact decimal) to major units (double)."""
    return minor.cast(BALANCE) / F.lit(100.0)


def _account(name: str) -> Column:
    """An account number, with empty text read as missing."""
    return F.nullif(F.col(name), F.lit(""))


def principal_sum(suffix: str = "") -> Column:
    """Sum of the seven principal parts of a snapshot row, in minor units.

    ``suffix`` is ``""`` for nominal amounts or ``"_eq"`` for local-currency
    equivalents. The principal part is dropped when its account is missing or
    equals the rollover account, and a missing principal amount counts as 0.
    The rollover part is dropped when the rollover account is missing or
    equals the revised-rollover account. Any other missing part makes the
    whole sum missing.
    """
    principal_acc = _account("principal_account")
    rollover_acc = _account("rollover_account")
    revised_acc = _account("revised_rollover_account")

    def amount(part: str) -> Column:
        return F.col(f"{part}{suffix}")

    principal = F.when(
        principal_acc.isNull() | (principal_acc == rollover_acc), _zero()
    ).otherwise(F.coalesce(amount("principal"), _zero()))
    rollover = F.when(
        rollover_acc.isNull() | (revised_acc == rollover_acc), _zero()
    ).otherwise(amount("rollover"))
    return (
        principal
        + amount("overdue")
        + amount("claim_principal")
        + F.abs(amount("revised_principal"))
        + F.abs(amount("revised_rollover"))
        + amount("claim_overdue")
        + rollover
    )


def local_balance() -> Column:
    """Balance from the stored local-currency equivalents, in major units."""
    return _major(principal_sum("_eq"))


def converted_balance(rate: Column, base: Column) -> Column:
    """Balance from nominal amounts at ``rate`` per ``base`` units, in major units.

    A zero ``base`` gives a missing balance instead of an error.
    """
    converted = principal_sum("").cast(BALANCE) * rate.cast(BALANCE)
    return F.try_divide(converted, base.cast(BALANCE)) / F.lit(100.0)


def daily_fx_balance(currency: Column, rate: Column, base: Column) -> Column:
    """Same-day-rate valuation: local currency or a missing rate use equivalents."""
    return F.when(currency == 0, local_balance()).when(rate.isNull(), local_balance()).otherwise(
        converted_balance(rate, base)
    )


def fixed_fx_balance(rate: Column, base: Column) -> Column:
    """Fixed-date valuation: the rate if there is one, else the equivalents."""
    return F.when(rate.isNull(), local_balance()).otherwise(converted_balance(rate, base))


def legacy_balance() -> Column:
    """Balance of an older-system row, in local major units.

    With a negative revised rollover the balance is rollover, overdue and
    both claims plus the revised rollover's magnitude; otherwise it is the
    rest minus both hopeless amounts. A missing amount used by the chosen
    formula makes the balance missing.
    """
    revised = F.col("revised_rollover_eq")
    recovering = (
        F.col("rollover_eq")
        + F.col("overdue_eq")
        + F.col("claim_principal_eq")
        + F.col("claim_overdue_eq")
        - revised
    )
    remaining = F.col("rest_eq") - F.col("hopeless_eq") - F.col("hopeless_overdue_eq")
    return _major(F.when(revised < 0, recovering).otherwise(remaining))
