"""Planning the next ingestion run: which slices to ask again, and what the download specs should hold."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.functions.csvtext import normalized_body
from statstar.ingest.grid import request_urls
from statstar.ingest.jobs import GRID_SQL, observation_specs
from statstar.ingest.resume import SLICE
from statstar.session import new_workspace
from statstar.sinks.versions import replace_version
from statstar.sources.landing import landing_table


def _same_slice(prefix: str):
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(prefix + c)) for c in SLICE])


def slice_history(replies: DataFrame) -> DataFrame:
    """Per slice: its last run with a page, that run's number of pages, and why to ask it again.

    Only digests of the bodies are shuffled.
    """
    ok = F.col("status") == 200
    pages = replies.groupBy(*SLICE, "run_time", "page_no").agg(
        F.max(F.struct("received_at", "reply_id", "status")).alias("last"),
        F.max(F.when(ok, F.struct("received_at", "reply_id", F.sha2(normalized_body("body"), 256).alias("digest")))).alias("page"))
    content = F.sort_array(F.collect_list(F.when(F.col("page").isNotNull(), F.struct("page_no", "page.digest"))))
    runs = pages.groupBy(*SLICE, "run_time").agg(F.max("last").alias("last"), content.alias("content"))
    by_run = F.sort_array(F.collect_list(F.struct("run_time", "last.status", "content")), asc=False)  # a handful of runs
    slices = runs.groupBy(*SLICE).agg(by_run.alias("runs")).withColumn("landed", F.filter("runs", lambda r: F.size(r["content"]) > 0))
    last, earlier = F.get("landed", F.lit(0)), F.get("landed", F.lit(1))
    reason = (F.when(last.isNull(), "new").when(F.col("runs")[0]["status"] != 200, "cut off").when(earlier.isNull(), "single")
              .when(last["content"] != earlier["content"], "changed").otherwise("stable"))
    return slices.select(*SLICE, last["run_time"].alias("last_run"),
                         F.when(last.isNull(), 1).otherwise(F.size(last["content"])).cast("bigint").alias("requests"), reason.alias("reason"))


def with_history(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Requests with last_run, the number of requests that their slice takes, and the reason to send them."""
    known = history.select(*[F.col(c).alias(f"_h_{c}") for c in SLICE], "last_run", F.col("requests").alias("_n"), F.col("reason").alias("_why"))
    return requests.join(known, _same_slice("_h_"), "left").withColumn("requests", F.coalesce("_n", F.lit(1).cast("bigint"))).withColumn(
        "reason", F.coalesce("_why", F.lit("new"))).drop("_n", "_why", *[f"_h_{c}" for c in SLICE])


def plan_next_ingestion(spark: SparkSession, landing_dir: str, table_path: str | None = None) -> DataFrame:
    """Every configured observation slice with its history, stored as requests that ``ingest`` takes.

    To leave out what hardly changes, filter the stored requests by ``reason``.
    """
    requests = request_urls(observation_specs(landing_table(spark, landing_dir, "request_specs")))
    plan = with_history(requests, slice_history(landing_table(spark, landing_dir, "landed_pages")))
    stored = replace_version(plan, table_path or new_workspace(spark, "next-ingestion"))
    return stored.select(*SLICE, "last_run", "requests", "reason")


# ---------------------------------------------------------------- download specs

def _whole(column: str, kind: str):
    text = F.regexp_replace(column, r"^\s+|\s+$", "")
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast(kind)).alias(column)


def derived_specs(section_periods: DataFrame, specs: DataFrame, years) -> DataFrame:
    """One download spec per variable of the dictionary, compared with the configured ones.

    ``missing`` counts (section, period) pairs that no configured spec of the variable asks for,
    ``obsolete`` configured pairs that the dictionary lacks.  Ids that aren't whole numbers are left out.
    """
    pair = ["variable_id", "section_id", "period_id"]
    listed = section_periods.select(_whole("variable_id", "bigint"), _whole("section_id", "int"), _whole("period_id", "int"))
    configured = specs.select("variable_id", F.explode("periods").alias("p")).select(
        "variable_id", "p.section_id", F.explode("p.period_ids").alias("period_id"))
    pairs = listed.select(*pair, F.lit(1).alias("listed"), F.lit(0).alias("asked")).unionByName(
        configured.select(*pair, F.lit(0).alias("listed"), F.lit(1).alias("asked"))).dropna(subset=pair)
    pairs = pairs.groupBy(*pair).agg(F.max("listed").alias("listed"), F.max("asked").alias("asked"))
    sections = pairs.groupBy("variable_id", "section_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("listed") == 1, F.col("period_id")))).alias("period_ids"),
        F.sum(F.col("listed") * (1 - F.col("asked"))).alias("missing"), F.sum(F.col("asked") * (1 - F.col("listed"))).alias("obsolete"))
    entry = F.when(F.size("period_ids") > 0, F.struct("section_id", "period_ids"))
    found = sections.groupBy("variable_id").agg(
        F.sort_array(F.collect_list(entry)).alias("periods"), F.sum(F.size("period_ids")).alias("pairs"),
        F.sum("missing").alias("missing"), F.sum("obsolete").alias("obsolete")).where("pairs > 0")
    years = sorted(set(years))
    return found.select(
        "variable_id", F.concat(F.lit("var_"), F.col("variable_id")).alias("dataset"),
        F.transform("periods", lambda p: p["section_id"]).alias("sections"), "periods",
        F.array(*map(F.lit, years)).cast("array<int>").alias("years"), (F.col("pairs") * len(years)).alias("requests"), "missing", "obsolete")


def generate_request_specs(spark: SparkSession, landing_dir: str, years=range(2010, 2023),
                           table_path: str | None = None) -> DataFrame:
    """Derive every variable's download spec and store them in the form of ``request_specs``.

    The endpoint, language and page size are those of the first configured observation spec.
    """
    specs = landing_table(spark, landing_dir, "request_specs")
    found = derived_specs(landing_table(spark, landing_dir, "section_periods"), specs, years)
    model = observation_specs(specs).orderBy("dataset").first()
    shared = {c: F.lit(model[c] if model else None).cast(specs.schema[c].dataType) for c in specs.columns if c not in found.columns}
    stored = replace_version(found.withColumns(shared), table_path or new_workspace(spark, "request-specs"))
    return stored.select(*found.columns)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_BODY = "regexp_replace(replace(regexp_replace(body, '^\\x{FEFF}', ''), chr(13) || chr(10), chr(10)), '[\\r\\n]+$', '')"
_SLICE = ", ".join(SLICE)

PLAN_NEXT_INGESTION_SQL = f"""
WITH s0 AS (SELECT * FROM request_specs WHERE subcategory = 'variable-data-section'),
""" + GRID_SQL.replace("WITH s AS (", "s AS (").replace("FROM request_specs", "FROM s0") + f"""
, r AS (SELECT {_SLICE}, run_time, page_no, arg_max(status, (received_at, reply_id)) AS status, max((received_at, reply_id)) AS latest,
               arg_max({_BODY}, (received_at, reply_id)) FILTER (WHERE status = 200) AS body
        FROM landed_pages GROUP BY ALL),
u AS (SELECT {_SLICE}, run_time, arg_max(status, latest) AS status, count(body) AS pages,
             list((page_no, body) ORDER BY page_no) FILTER (WHERE body IS NOT NULL) AS content FROM r GROUP BY ALL),
h AS (SELECT {_SLICE}, arg_max(status, run_time) AS status, max(run_time) FILTER (WHERE pages > 0) AS last_run,
             list((run_time, pages, content) ORDER BY run_time DESC) FILTER (WHERE pages > 0) AS l FROM u GROUP BY ALL)
SELECT c.dataset, c.section_id, c.year, c.period_id, h.last_run, CASE WHEN h.last_run IS NULL THEN 1 ELSE l[1][2] END AS requests,
       CASE WHEN h.last_run IS NULL THEN 'new' WHEN h.status <> 200 THEN 'cut off' WHEN len(l) = 1 THEN 'single'
            WHEN l[1][3] IS DISTINCT FROM l[2][3] THEN 'changed' ELSE 'stable' END AS reason
FROM c LEFT JOIN h ON {" AND ".join(f"h.{k} IS NOT DISTINCT FROM c.{k}" for k in SLICE)}
"""

GENERATE_REQUEST_SPECS_SQL = """
WITH d AS (SELECT DISTINCT TRY_CAST(trim(variable_id) AS BIGINT) AS v, TRY_CAST(trim(section_id) AS INTEGER) AS s,
                  TRY_CAST(trim(period_id) AS INTEGER) AS p FROM section_periods
           WHERE regexp_full_match(trim(variable_id), '[0-9]+') AND regexp_full_match(trim(section_id), '[0-9]+')
             AND regexp_full_match(trim(period_id), '[0-9]+')),
l AS (SELECT * FROM d WHERE v IS NOT NULL AND s IS NOT NULL AND p IS NOT NULL),
e AS (SELECT variable_id AS v, unnest(periods) AS x FROM request_specs),
q AS (SELECT DISTINCT v, s, p FROM (SELECT v, x.section_id AS s, unnest(x.period_ids) AS p FROM e)
      WHERE v IS NOT NULL AND s IS NOT NULL AND p IS NOT NULL),
g AS (SELECT v, s, list(p ORDER BY p) AS ids FROM l GROUP BY v, s)
SELECT v AS variable_id, 'var_' || v AS dataset, list(s ORDER BY s) AS sections,
       list(row(s, ids) ORDER BY s) AS periods, range(2010, 2023)::INTEGER[] AS years,
       13 * sum(len(ids))::BIGINT AS requests,
       (SELECT count(*) FROM (SELECT s, p FROM l WHERE l.v = g.v EXCEPT SELECT s, p FROM q WHERE q.v = g.v)) AS missing,
       (SELECT count(*) FROM (SELECT s, p FROM q WHERE q.v = g.v EXCEPT SELECT s, p FROM l WHERE l.v = g.v)) AS obsolete
FROM g GROUP BY v
"""
