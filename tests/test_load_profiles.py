"""The loan book's profile by month of loading against exact ranks."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskframe.operators.load_profiles import QUANTILES, numeric_columns
from riskframe.plans import feed_jobs
from riskframe.sources.loans import LOAN_BOOK_SCHEMA


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_profile_of_every_month(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{data_dir}/loan_book.parquet").collect()
    months = np.array([f"{r.loaded_at:%Y-%m}" for r in rows])
    found = {(r.load_month, r.column_name): r for r in feed_jobs.profile_by_load(spark, data_dir).collect()}
    names = numeric_columns(LOAN_BOOK_SCHEMA)
    assert set(found) == {(month, name) for month in set(months.tolist()) for name in names}
    for name in names:
        column = np.array([math.nan if r[name] is None else r[name] for r in rows], dtype=float)
        for month in sorted(set(months.tolist())):
            r, values = found[month, name], np.sort(column[(months <= month) & ~np.isnan(column)])
            assert (r.rows, r.non_null) == ((months <= month).sum(), len(values))
            if not len(values):
                assert (r.min_value, r.median, r.max_value) == (None, None, None)
                continue
            assert (r.min_value, r.max_value) == (values[0], values[-1])
            for quantile, q in QUANTILES.items():
                below, upto = (np.searchsorted(values, r[quantile], side) / len(values) for side in ("left", "right"))
                assert upto > below and below <= q + 0.01 and upto >= q - 0.01
