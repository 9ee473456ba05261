"""Input tables: declared schemas, keys and a loader.

Tables are read with their declared schema (never inferred), so a changed
upstream type fails at read time instead of silently changing results.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(20, 0)

# Amount columns of a snapshot row, without the "_eq" suffix.
SNAPSHOT_AMOUNTS = (
    "principal",
    "overdue",
    "claim_principal",
    "revised_principal",
    "revised_rollover",
    "claim_overdue",
    "rollover",
)


def _fields(*pairs) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in pairs])


SNAPSHOTS = _fields(
    ("deal_id", LongType()),
    ("site_id", IntegerType()),
    ("snapshot_date", DateType()),
    ("dpd", IntegerType()),
    ("deal_type_id", IntegerType()),
    ("deal_no", StringType()),
    ("counterparty_id", LongType()),
    ("counterparty_name", StringType()),
    ("branch_id", IntegerType()),
    ("branch_name", StringType()),
    ("commercial_type_id", IntegerType()),
    ("currency_id", IntegerType()),
    ("principal_account", StringType()),
    ("rollover_account", StringType()),
    ("revised_rollover_account", StringType()),
    *[(f"{a}{s}", MONEY) for a in SNAPSHOT_AMOUNTS for s in ("", "_eq")],
    ("loaded_at", TimestampType()),
)

DPD_FACTS = _fields(
    ("deal_id", LongType()),
    ("site_id", IntegerType()),
    ("snapshot_date", DateType()),
    ("dpd", IntegerType()),
)

LEGACY_BALANCES = _fields(
    ("deal_id", LongType()),
    ("site_id", IntegerType()),
    ("snapshot_date", DateType()),
    ("revised_rollover_eq", MONEY),
    ("rollover_eq", MONEY),
    ("overdue_eq", MONEY),
    ("claim_principal_eq", MONEY),
    ("claim_overdue_eq", MONEY),
    ("rest_eq", MONEY),
    ("hopeless_eq", MONEY),
    ("hopeless_overdue_eq", MONEY),
)

FX_RATES = _fields(
    ("snapshot_date", DateType()),
    ("currency_id", IntegerType()),
    ("rate", DecimalType(18, 6)),
    ("base", DecimalType(10, 0)),
)

COMMERCIAL_TYPES = _fields(("commercial_type_id", IntegerType()), ("description", StringType()))
LOAN_REQUEST_DIM = _fields(("deal_id", LongType()), ("loan_type_name", StringType()))
LOAN_REQUESTS = _fields(("deal_id", LongType()), ("loan_type_code", IntegerType()))
LOAN_TYPES = _fields(("loan_type_code", IntegerType()), ("loan_type_name", StringType()))
COUNTERPARTIES = _fields(
    ("counterparty_id", LongType()),
    ("site_id", IntegerType()),
    ("counterparty_type_id", IntegerType()),
)

SCHEMAS: dict[str, StructType] = {
    "snapshots": SNAPSHOTS,
    "dpd_facts": DPD_FACTS,
    "legacy_balances": LEGACY_BALANCES,
    "fx_rates": FX_RATES,
    "commercial_types": COMMERCIAL_TYPES,
    "loan_request_dim": LOAN_REQUEST_DIM,
    "loan_requests": LOAN_REQUESTS,
    "loan_types": LOAN_TYPES,
    "counterparties": COUNTERPARTIES,
}

# The key each table is expected to be unique on.
KEYS: dict[str, tuple[str, ...]] = {
    "snapshots": ("deal_id", "site_id", "snapshot_date"),
    "dpd_facts": ("deal_id", "site_id", "snapshot_date"),
    "legacy_balances": ("deal_id", "site_id", "snapshot_date"),
    "fx_rates": ("snapshot_date", "currency_id"),
    "commercial_types": ("commercial_type_id",),
    "loan_request_dim": ("deal_id",),
    "loan_requests": ("deal_id",),
    "loan_types": ("loan_type_code",),
    "counterparties": ("counterparty_id", "site_id"),
}

# Tables whose size does not grow with the portfolio (code lists and the
# rate table); only these are ever broadcast explicitly, and only after a
# row-count check.
BOUNDED_TABLES = ("fx_rates", "commercial_types", "loan_types")


CATALOG = "catalog:"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    ``root`` is a folder of parquet tables, or ``catalog:<database>`` for tables
    that the session's catalog knows by name.
    """
    if root.startswith(CATALOG):
        return spark.table(f"{root.removeprefix(CATALOG)}.{name}").to(SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_snapshot_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Snapshot deliveries as a stream, one parquet file per delivery.

    Files are taken in order of arrival (modification time); at most
    ``files_per_batch`` files go into one micro-batch.
    """
    reader = spark.readStream.schema(SNAPSHOTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@dataclass
class LoanTables:
    """The nine input tables of one data folder or catalog database, read lazily.

    Loan-day tables may carry exact copies of rows; ``distinct`` versions
    collapse them on the table key (rows equal in the key are copies).
    """

    spark: SparkSession
    root: str
    # Stored size (bytes) under which a non-growing table is broadcast.
    broadcast_bytes: int = 8 * 1024 * 1024
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _sizes: dict[str, int] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def stored_bytes(self, name: str) -> int:
        """Size of a table by Spark's statistics (no Spark job); huge if it is unknown."""
        if name not in self._sizes:
            plan = getattr(self, name)._jdf.queryExecution().optimizedPlan()
            self._sizes[name] = int(plan.stats().sizeInBytes())
        return self._sizes[name]

    def small(self, name: str) -> DataFrame:
        """A non-growing table, marked for broadcast once its stored size is checked.

        Above the bound (or for any table that grows with the portfolio) the
        plain table is returned and Spark picks the join strategy.
        """
        df = getattr(self, name)
        if name not in BOUNDED_TABLES:
            return df
        return F.broadcast(df) if self.stored_bytes(name) <= self.broadcast_bytes else df

    def distinct(self, name: str) -> DataFrame:
        """The table with exact repeated rows counted once."""
        return collapse_copies(getattr(self, name), name)


def collapse_copies(df: DataFrame, name: str = "snapshots") -> DataFrame:
    """Count exact repeated rows of a loan-day table once.

    Rows equal in the table key are copies, so the key decides. Call it
    after per-row derivations (valuation, labels): the shuffle then carries
    the few derived columns instead of every raw amount, and the aggregate
    combines copies map-side first.
    """
    return df.dropDuplicates(list(KEYS[name]))
