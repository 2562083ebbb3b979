"""The SQL-checked queries over the small copy of the tables with nulls and repeats."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same_rows, data_root, duck
from tests.test_reports_oracle import CASES as REPORT_CASES
from tests.test_star_oracle import CASES as STAR_CASES

CASES = STAR_CASES + REPORT_CASES


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_matches_sql(spark, job, sql):
    base = os.path.join(data_root(), "odd")
    assert_same_rows(job(spark, base), duck(base), sql)
