"""Jobs without a SQL statement, checked against brute-force versions on small data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlens.plans import history, models, portfolio, quality
from loanlens.sources.tables import KEYS, SCHEMAS, read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_survival_matches_kaplan_meier_by_hand(spark, root):
    episodes = history.delinquency_episodes(spark, root).toPandas()
    observed = episodes[~episodes["left_open"]]
    cured = observed["cure_date"].notna()
    duration = np.where(
        cured,
        (pd.to_datetime(observed["cure_date"]) - pd.to_datetime(observed["start_date"])).dt.days,
        (pd.to_datetime(observed["end_date"]) - pd.to_datetime(observed["start_date"])).dt.days + 1,
    )
    survival, expected = 1.0, []
    for k in range(1, 61):
        at_risk = int((duration >= k).sum())
        events = int(((duration == k) & cured).sum())
        survival *= 1.0 if at_risk == 0 else 1 - events / at_risk
        expected.append((k, at_risk, events, survival))
    got = [tuple(r) for r in history.cure_time_survival(spark, root).collect()]
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    assert [g[3] for g in got] == pytest.approx([e[3] for e in expected])


def test_markov_projection_matches_matrix_power(spark, root):
    shares = history.daily_bucket_transitions(spark, root).toPandas()
    got = history.bucket_markov_projection(spark, root).toPandas()
    names = list(got[got["step"] == 0]["bucket"])
    p = np.zeros((len(names), len(names)))
    for r in shares.itertuples():
        p[names.index(r.from_bucket), names.index(r.to_bucket)] = r.share
    for i in range(len(names)):
        if p[i].sum() == 0:
            p[i, i] = 1
    snaps = read_table(spark, root, "snapshots").filter(F.col("dpd").isNotNull()).toPandas()
    snaps = snaps.drop_duplicates(["deal_id", "site_id", "snapshot_date"])
    latest = snaps[snaps["snapshot_date"] == snaps["snapshot_date"].max()]
    bins = [-np.inf, 0, 30, 60, 90, 120, 150, 180, np.inf]
    mix = pd.cut(latest["dpd"], bins=bins, labels=names).value_counts(normalize=True)
    v = np.array([mix.get(n, 0.0) for n in names])
    for k in (0, 1, 30):
        row = got[got["step"] == k].set_index("bucket")["share"]
        assert [row[n] for n in names] == pytest.approx(list(v @ np.linalg.matrix_power(p, k)), abs=1e-9)
    assert got.groupby("step")["share"].sum().to_numpy() == pytest.approx(np.ones(31))


def test_distinct_overdue_estimate_is_close(spark, root):
    got = portfolio.approx_distinct_overdue_loans(spark, root)
    exact = (
        read_table(spark, root, "snapshots")
        .filter(F.col("dpd") >= 1)
        .groupBy("snapshot_date", "site_id")
        .agg(F.countDistinct("deal_id").alias("exact"))
    )
    rows = got.join(exact, ["snapshot_date", "site_id"]).collect()
    assert len(rows) == exact.count()
    for r in rows:
        limit = 2 if r["exact"] < 40 else 0.05 * r["exact"]
        assert abs(r["overdue_loans_estimate"] - r["exact"]) <= limit


def test_quantiles_are_within_one_percent_of_rank(spark, root):
    from loanlens.plans.migration import reconcile_dpd

    panel = reconcile_dpd(spark, root).filter(
        (F.col("dpd") >= 1) & (F.col("snapshot_date") >= F.lit("2026-04-01"))
    ).toPandas()
    got = portfolio.approx_dpd_quantiles(spark, root).toPandas().set_index("site_id")
    for site, group in panel.groupby("site_id"):
        values = np.sort(group["dpd"].to_numpy())
        n = len(values)
        assert got.loc[site, "rows"] == n
        for q, col in ((0.5, "dpd_p50"), (0.9, "dpd_p90")):
            v = got.loc[site, col]
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_key_check_counts_by_hand(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = {r["table_name"]: r for r in quality.input_key_check(spark, root).collect()}
    assert set(got) == set(SCHEMAS)
    for name, keys in KEYS.items():
        df = read_table(spark, root, name).toPandas()
        distinct = df.astype(str).drop_duplicates()
        assert got[name]["rows"] == len(df)
        assert got[name]["repeated_rows"] == len(df) - len(distinct)
        assert got[name]["null_key_rows"] == int(df[list(keys)].isna().any(axis=1).sum())
        per_key = distinct.groupby(list(keys)).size()
        assert got[name]["conflicting_keys"] == int((per_key > 1).sum())


@pytest.mark.parametrize("job", [models.delinquency_entry_model, models.cure_propensity_model])
def test_models_beat_chance_on_held_out_days(spark, root, job):
    scored = job(spark, root)
    rows = scored.collect()
    assert rows, "no loans scored"
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert rows[0]["holdout_auc"] > 0.55
