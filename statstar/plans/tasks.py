"""Extract-transform-load tasks that a data team defines itself.

A task reads named inputs, applies an optional transform and writes the result.
Without a transform the first input is written as it is.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.schema import DEFAULT_SNAPSHOT_DATE
from statstar.session import new_workspace, unique_namespace
from statstar.sinks.tables import refuse_empty, snapshot_stamp, store_table
from statstar.sources.landing import landing_table


def etl_task(spark: SparkSession, inputs: Mapping[str, DataFrame],
             transform: Callable[..., DataFrame] | None = None, *, namespace: str, table: str,
             base_uri: str, mode: str = "overwrite", snapshot_date: str | None = None,
             allow_empty: bool = False, fmt: str = "parquet") -> DataFrame:
    """Run one task and return the stored table as read back.

    ``transform`` receives the inputs as keyword arguments and returns one DataFrame.
    ``mode`` is 'overwrite' (full load: data and schema replaced) or 'append'
    (rows added, columns matched by name).  A ``snapshot_date`` is stamped on rows
    that have none.
    """
    if not inputs:
        raise ValueError("a task needs at least one input")
    for name, df in inputs.items():
        refuse_empty(df, allow_empty, f"input {name}")
    result = transform(**inputs) if transform else next(iter(inputs.values()))
    if snapshot_date:
        result = snapshot_stamp(result, snapshot_date)
    return store_table(spark, result, namespace, table, base_uri, mode=mode,
                       allow_empty=allow_empty, fmt=fmt)


@dataclass(frozen=True)
class Task:
    """One table to load: its name, the landed tables it reads, and how.

    ``transform`` receives the inputs by name; ``mode`` is 'overwrite' or 'append'.
    """

    table: str
    inputs: tuple[str, ...]
    transform: Callable[..., DataFrame] | None = None
    mode: str = "overwrite"


def used_presentations(presentations: DataFrame, observations: DataFrame) -> DataFrame:
    """Distinct presentations that occur in the observations."""
    used = observations.select("presentation_id").distinct()
    return presentations.join(used, "presentation_id", "left_semi").select("presentation_id", "name", "unit").distinct()


#: A copy, a log that grows with each run, and a table with a transform of its own.
EXAMPLE_TASKS = (
    Task("areas_copy", ("areas", "flags")),
    Task("flag_log", ("flags",), mode="append"),
    Task("flag_log", ("flags",), mode="append"),
    Task("used_presentations", ("presentations", "observations"), used_presentations),
    Task("used_presentations", ("presentations", "observations"), used_presentations),
)


def run_user_tasks(spark: SparkSession, landing_dir: str, tasks: Iterable[Task] = EXAMPLE_TASKS,
                   snapshot_date: str = DEFAULT_SNAPSHOT_DATE, base_uri: str | None = None,
                   namespace: str | None = None, allow_empty: bool = False) -> DataFrame:
    """Run the tasks in order and report each target table as read back.

    An error in a transform ends the run; an empty input or result is refused unless ``allow_empty``.
    """
    base, namespace = base_uri or new_workspace(spark, "tasks"), namespace or unique_namespace("tasks")
    targets = {}
    for task in tasks:
        inputs = {name: landing_table(spark, landing_dir, name) for name in task.inputs}
        targets[task.table] = etl_task(
            spark, inputs, task.transform, namespace=namespace, table=task.table, base_uri=base, mode=task.mode,
            snapshot_date=snapshot_date, allow_empty=allow_empty)
    reports = [spark.table(f"{namespace}.{name}").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("task"), "rows", F.array(*map(F.lit, table.columns)).alias("columns"))
        for name, table in targets.items()]
    return reduce(DataFrame.unionByName, reports)
