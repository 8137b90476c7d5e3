"""Tables merged load after load: a repeated load changes nothing, late runs find their place."""

import os

import pytest
from pyspark.sql import functions as F
from statstar.plans.history import latest_observation_values, scd2_position_labels
from statstar.plans.pages import ingestion_run_log

CASES = [("observations", latest_observation_values), ("positions", scd2_position_labels),
         ("landed_pages", ingestion_run_log)]


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("dataset,load", CASES, ids=[c[1].__name__ for c in CASES])
def test_loads_in_any_order_equal_one_load(spark, odd_dir, scratch_dir, dataset, load):
    rows = spark.read.parquet(os.path.join(odd_dir, f"{dataset}.parquet"))
    runs = sorted(r[0] for r in rows.select("run_time").distinct().collect())
    expected = _rows(load(spark, odd_dir))
    for first, table in ((runs[0], "oldest-first"), (runs[-1], "newest-first")):
        landing = f"{scratch_dir}/{table}-landing"
        rows.where(F.col("run_time") == first).write.parquet(f"{landing}/{dataset}.parquet")
        load(spark, landing, f"{scratch_dir}/{table}")
        assert _rows(load(spark, odd_dir, f"{scratch_dir}/{table}")) == expected
        assert _rows(load(spark, odd_dir, f"{scratch_dir}/{table}")) == expected
