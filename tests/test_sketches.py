"""Approximate answers checked against exact counts and their stated error bounds."""

import math
import os

import numpy as np

from statstar.functions.keys import null_safe_hash
from statstar.operators.cells import current_cells
from statstar.plans.series import hash_sample, value_quantiles
from statstar.schema import ADDRESS_COLUMNS


def test_quantiles_within_rank_error(spark, sf01):
    cells = current_cells(spark.read.parquet(os.path.join(sf01, "observations.parquet")))
    values = {}
    for r in cells.where("value IS NOT NULL").select("variable_id", "value").collect():
        values.setdefault(r.variable_id, []).append(r.value)
    for r in value_quantiles(cells).collect():
        xs = np.sort(values[r.variable_id])
        n = len(xs)
        assert r.cells == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            k = math.ceil(q * n)
            assert v in set(xs)
            assert (xs < v).sum() <= k + 0.01 * n and (xs <= v).sum() >= k - 0.01 * n


def test_sample_is_repeatable_and_about_one_percent(spark, sf01):
    cells = current_cells(spark.read.parquet(os.path.join(sf01, "observations.parquet")))
    a = hash_sample(cells, 0.01, 7)
    b = hash_sample(cells.repartition(3), 0.01, 7)
    key = null_safe_hash(*ADDRESS_COLUMNS)
    ka = sorted(r[0] for r in a.select(key).collect())
    assert ka == sorted(r[0] for r in b.select(key).collect())
    assert len(ka) == len(set(ka))
    per_var = {r.variable_id: r["count"] for r in cells.groupBy("variable_id").count().collect()}
    kept = {r.variable_id: r["count"] for r in a.groupBy("variable_id").count().collect()}
    for v, n in per_var.items():
        assert abs(kept.get(v, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1, v
