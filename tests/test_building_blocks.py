"""Generic task, typed projections and file landing."""

import os
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType
from statstar.operators.typed import apply_schema, typed_projection
from statstar.plans.tasks import etl_task


def test_task_without_transform_writes_first_input(spark, scratch_dir):
    a = spark.createDataFrame([("x", 1)], "k string, v int")
    b = spark.createDataFrame([("y", 2)], "k string, v int")
    out = etl_task(spark, {"a": a, "b": b}, namespace="task_ns", table="t1", base_uri=scratch_dir,
                   snapshot_date="2025-01-09")
    assert [tuple(r) for r in out.collect()] == [("x", 1, "2025-01-09")]


def test_task_with_transform_and_append(spark, scratch_dir):
    a = spark.createDataFrame([("x", 1), ("x", 1)], "k string, v int")
    b = spark.createDataFrame([("x", "label")], "k string, name string")
    out = etl_task(spark, {"a": a, "b": b},
                   lambda a, b: a.distinct().join(b, "k"),
                   namespace="task_ns", table="t2", base_uri=scratch_dir)
    assert [tuple(r) for r in out.collect()] == [("x", 1, "label")]
    again = etl_task(spark, {"a": a.select("v", "k").join(b, "k")}, namespace="task_ns",
                     table="t2", base_uri=scratch_dir, mode="append")
    assert again.count() == 3


def test_typed_projection_and_schema(spark):
    df = spark.createDataFrame([(" 12.7", "True", "a"), ("x", "tak", None)],
                               "n string, flag string, s string")
    rows = typed_projection(df, [("n", "int", "number"), ("flag", "boolean"), "s"]).collect()
    assert [tuple(r) for r in rows] == [(12, True, "a"), (None, None, None)]
    schema = StructType([StructField("s", StringType()), StructField("n", IntegerType()),
                         StructField("flag", BooleanType())])
    typed = apply_schema(df, schema)
    assert [f.dataType for f in typed.schema.fields] == [StringType(), IntegerType(), BooleanType()]
    assert [tuple(r) for r in typed.collect()] == [("a", 12, True), (None, None, None)]
