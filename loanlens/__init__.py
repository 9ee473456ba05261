"""Loan delinquency analytics on Spark.

Reports over daily loan snapshots: the balance-weighted inflow from current
to overdue, loan-level bucket migration, and portfolio views built from the
same operators.
"""

__version__ = "0.1.0"
