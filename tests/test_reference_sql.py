"""Every job that has a reference SQL statement returns what the statement returns.

The statements sit next to the jobs as ``<JOB>_SQL`` constants; DuckDB runs
them over the same parquet tables.
"""

from __future__ import annotations

import pytest

from loanlens.plans import history, inflow, migration, portfolio, quality, valuation
from tests.compare import diff_rows, duckdb_rows

MODULES = (valuation, migration, inflow, portfolio, history, quality)
PAIRS = sorted(
    (attr[: -len("_SQL")].lower(), module)
    for module in MODULES
    for attr in dir(module)
    if attr.endswith("_SQL") and not attr.startswith("_") and hasattr(module, attr[: -len("_SQL")].lower())
)


def test_statements_found():
    assert len(PAIRS) >= 25


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,module", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_statement(spark, data_dir, folder, name, module):
    root = f"{data_dir}/{folder}"
    cols, expected = duckdb_rows(root, getattr(module, f"{name.upper()}_SQL"))
    df = getattr(module, name)(spark, root)
    assert df.columns == cols
    problems = diff_rows(expected, [tuple(r) for r in df.collect()])
    assert not problems, "\n".join(problems)
