"""Delinquency-entry and cure-propensity models on the loan-day panel.

Both train a logistic regression (Spark ML, distributed) on loan-days whose
30-day outcome is known, evaluate it on a fifth of the loans held out, and
score the loans of the data's latest day.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.features import loan_day_features, with_future_label
from loanlens.operators.scope import LOAN
from loanlens.session import work_dir
from loanlens.sources.tables import LoanTables

log = logging.getLogger(__name__)

NUMERIC = [
    "dpd",
    "past_max_dpd",
    "past_overdue_rows",
    "ever_max_dpd",
    "days_since_overdue",
    "dpd_change",
    "age_days",
    "foreign",
    "log_balance",
]
HOLDOUT_ONE_IN = 5
#: Stored bytes of snapshots (some 200,000 rows) whose loan-days one task sorts, and the most tasks.
TASK_BYTES = 4 * 1024 * 1024
MOST_TASKS = 4000
CATEGORICAL = ["product_group", "counterparty_type"]


def _pipeline(numeric: list[str]) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL])
    assembler = VectorAssembler(
        inputCols=numeric + [f"{c}_oh" for c in CATEGORICAL], outputCol="features", handleInvalid="keep"
    )
    model = LogisticRegression(labelCol="label", weightCol="weight", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def _tasks(t: LoanTables) -> int | None:
    """Tasks for the loan-days, so that the memory of one does not grow with the table; None if Spark's own number will do."""
    tasks = min(-(-t.stored_bytes("snapshots") // TASK_BYTES), MOST_TASKS)
    return tasks if tasks > t.spark.sparkContext.defaultParallelism else None


def fit_and_score(
    labelled: DataFrame,
    population,
    horizon_days: int,
    numeric: list[str],
) -> DataFrame:
    """Train on observed outcomes, report hold-out AUC, score the latest day.

    ``population`` selects the loan-days the model is about (current or
    overdue loans). Training rows end ``horizon_days`` before the latest
    day (their outcome is complete). Loans are held out whole, by a hash of
    their key: days of one loan share outcomes. Classes are weighted to equal
    total weight.
    """
    # The windowed features feed several passes (fit, evaluation, scoring);
    # checkpoint them once to the shared work folder.
    work_dir(labelled.sparkSession)
    labelled = labelled.checkpoint(eager=True)
    last_day = labelled.agg(F.max("snapshot_date")).first()[0]
    observed_until = last_day - timedelta(days=horizon_days)
    rows = labelled.filter(population & (F.col("snapshot_date") <= F.lit(observed_until)) & F.col("label").isNotNull())
    held_out = F.pmod(F.xxhash64(*LOAN), F.lit(HOLDOUT_ONE_IN)) == 0
    train = rows.filter(~held_out)
    positives, total = train.agg(F.sum("label"), F.count(F.lit(1))).first()
    positives, total = float(positives or 0), float(total or 0)
    share = positives / total if total else 0.0
    weight = F.when(F.col("label") == 1, 0.5 / max(share, 1e-9)).otherwise(0.5 / max(1 - share, 1e-9))
    model = _pipeline(numeric).fit(train.withColumn("weight", weight))
    holdout = rows.filter(held_out)
    auc = None
    if holdout.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(holdout))
    log.info("AUC %s on held-out loans", auc)
    scored = model.transform(labelled.filter(population & (F.col("snapshot_date") == F.lit(last_day))))
    return scored.select(
        *LOAN,
        F.col("snapshot_date").alias("score_date"),
        "dpd",
        "product_group",
        "balance",
        vector_to_array("probability")[1].alias("probability"),
        F.lit(auc).cast("double").alias("holdout_auc"),
    )


def delinquency_entry_model(spark: SparkSession, root: str, horizon_days: int = 30) -> DataFrame:
    """Probability that each loan current on the latest day goes 1+ days overdue within the horizon."""
    t = LoanTables(spark, root)
    features = loan_day_features(t.snapshots, t.dpd_facts, t.loan_request_dim, t.counterparties, t.fx_rates, partitions=_tasks(t))
    labelled = with_future_label(features, F.col("dpd") >= 1, horizon_days, "label")
    return fit_and_score(labelled, F.col("dpd") == 0, horizon_days, NUMERIC)


def cure_propensity_model(spark: SparkSession, root: str, horizon_days: int = 30) -> DataFrame:
    """Probability that each loan overdue on the latest day returns to 0 days past due within the horizon."""
    t = LoanTables(spark, root)
    features = loan_day_features(t.snapshots, t.dpd_facts, t.loan_request_dim, t.counterparties, partitions=_tasks(t))
    labelled = with_future_label(features, F.col("dpd") == 0, horizon_days, "label")
    numeric = [c for c in NUMERIC if c != "log_balance"]  # no rates, no balance
    return fit_and_score(labelled, F.col("dpd") >= 1, horizon_days, numeric).drop("balance")
