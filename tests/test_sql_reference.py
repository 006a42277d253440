"""Every job that has reference SQL beside it returns the same rows as that SQL."""

from __future__ import annotations

import os

import pytest

from salesyard.plans import cohorts, corrections, food, incremental, landing, normalized, quality, retail, star
from salesyard.sources import schema_load

from .oracle import assert_same_rows, duck

MODULES = [cohorts, corrections, food, retail, star, normalized, quality, incremental, landing, schema_load]


def _jobs():
    found = []
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_") and name not in ("MODEL_SQL",):
                job = name[:-4].lower()
                if callable(getattr(module, job, None)):
                    found.append(pytest.param(module, job, id=job))
    return found


@pytest.mark.parametrize("module,job", _jobs())
def test_job_matches_reference_sql(spark, data_root, module, job):
    for folder in ("sf0.001", "odd"):
        source = os.path.join(data_root, folder)
        if not os.path.isdir(source):
            source = os.path.join(os.path.dirname(data_root), folder)
        if not os.path.isdir(source):
            continue
        df = getattr(module, job)(spark, source)
        assert_same_rows(df, duck(source), getattr(module, job.upper() + "_SQL"))
