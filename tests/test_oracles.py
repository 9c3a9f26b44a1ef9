"""Every job that has a DuckDB statement of its result is compared with it.

The statements live beside the plan modules (``*_sql.py``); a constant
``NAME_SQL`` states what the job ``name`` (or ``name_job``) returns for the
default parameters.  Jobs are checked on the sf0.01 tables and on the small
copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib

import pytest

import oracle

PAIRS = [
    ("salescope.plans.scorecards", "salescope.plans.scorecards_sql"),
    ("salescope.plans.drilldown", "salescope.plans.drilldown_sql"),
    ("salescope.plans.geography", "salescope.plans.geography_sql"),
    ("salescope.plans.checks", "salescope.plans.checks_sql"),
    ("salescope.plans.batch", "salescope.plans.batch_sql"),
    ("salescope.plans.followup", "salescope.plans.followup_sql"),
    ("salescope.plans.shops", "salescope.plans.shops_sql"),
]


def _cases():
    out = []
    for plan_mod, sql_mod in PAIRS:
        try:
            sm = importlib.import_module(sql_mod)
            pm = importlib.import_module(plan_mod)
        except ModuleNotFoundError:
            continue
        for name in sorted(dir(sm)):
            if not name.endswith("_SQL") or name.startswith("_"):
                continue
            job = name[:-4].lower()
            fn = getattr(pm, job + "_job", None) or getattr(pm, job, None)
            if fn is not None and callable(fn):
                out.append(pytest.param(fn, getattr(sm, name), id=job))
    return out


CASES = _cases()


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_statement_sf001(spark, sf001, job, sql):
    oracle.assert_same(job(spark, sf001), oracle.duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_statement_odd_rows(spark, odd, job, sql):
    oracle.assert_same(job(spark, odd), oracle.duck(odd), sql)
