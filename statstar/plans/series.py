"""Time-series analysis of current observation cells.

Every query starts from ``current_cells``: one row per address with the greatest
run's number and the year as int.  A series is an address without its year, so a
series holds at most one cell per year; windows partitioned by series therefore hold
a bounded handful of rows whatever the data volume.  Groupings wider than a series
(variables, slot members) use aggregates that combine partially before the shuffle.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statstar.functions.keys import null_safe_hash, slot_key
from statstar.operators.cells import current_cells
from statstar.schema import ADDRESS_COLUMNS, SERIES_COLUMNS
from statstar.sources.landing import landing_table

SERIES = list(SERIES_COLUMNS)
ADDRESS = list(ADDRESS_COLUMNS)


def _cells(spark: SparkSession, landing_dir: str) -> DataFrame:
    return current_cells(landing_table(spark, landing_dir, "observations"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; the right side's key columns are dropped."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in keys])
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in keys])


# ---------------------------------------------------------------- aggregates

def year_totals(cells: DataFrame) -> DataFrame:
    """Counts, sum, extremes and mean per variable, section, period, presentation, year."""
    keys = ["variable_id", "section_id", "period_id", "presentation_id", "year"]
    return cells.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cells"),
        F.count("value").alias("valued"),
        F.sum("value").alias("total"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        F.avg("value").alias("mean"),
    )


def variable_year_totals(spark, landing_dir):
    """Totals of current values per variable, section, period, presentation and year."""
    return year_totals(_cells(spark, landing_dir))


def rollup_cube(cells: DataFrame) -> DataFrame:
    """Totals at five levels: (variable, year, slot 1, slot 2) rolled up to the grand total."""
    valued = cells.where(F.col("value").isNotNull()).select(
        "variable_id", "year", slot_key(1).alias("slot_key_1"), slot_key(2).alias("slot_key_2"),
        "value")
    rolled = valued.rollup("variable_id", "year", "slot_key_1", "slot_key_2").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("cells"),
        F.sum("value").alias("total"))
    level = (F.when(F.col("_gid") == 0, 4).when(F.col("_gid") == 1, 3)
             .when(F.col("_gid") == 3, 2).when(F.col("_gid") == 7, 1).otherwise(0))
    return rolled.select(level.cast("int").alias("level"), "variable_id", "year",
                         "slot_key_1", "slot_key_2", "cells", "total")


def slot_rollup_cube(spark, landing_dir):
    """Current values rolled up from (variable, year, slot 1, slot 2) to the grand total."""
    return rollup_cube(_cells(spark, landing_dir))


def member_shares(cells: DataFrame) -> DataFrame:
    """Each valued cell's share of its group: the address without position_id_1.

    Group totals are an aggregate (combined on the map side) joined back to the cells;
    a very large group is split by adaptive skew-join handling instead of being
    funnelled through one window task.
    """
    group = [c for c in ADDRESS if c != "position_id_1"]
    valued = cells.where(F.col("value").isNotNull())
    totals = valued.groupBy(*group).agg(F.sum("value").alias("group_total"))
    joined = _null_safe_join(valued, totals, group)
    share = F.when(F.col("group_total") != 0, F.col("value") / F.col("group_total"))
    return joined.select(*ADDRESS, "value", "group_total", share.alias("share"))


def member_share_of_total(spark, landing_dir):
    """Share of each cell in the total over the slot-1 members sharing its address."""
    return member_shares(_cells(spark, landing_dir))


def top_cells(cells: DataFrame, k: int = 5) -> DataFrame:
    """Cells ranked within (variable, section, period, presentation, year); rank <= k.

    ``rank`` gives ties one rank; Spark inserts a per-partition group limit before the
    shuffle for a rank filter, so only each task's top rows per group move.
    """
    group = ["variable_id", "section_id", "period_id", "presentation_id", "year"]
    w = Window.partitionBy(*group).orderBy(F.col("value").desc())
    ranked = cells.where(F.col("value").isNotNull()).withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= k).select(*ADDRESS, "value",
                                                    F.col("rank").cast("int").alias("rank"))


def top_members_by_value(spark, landing_dir):
    """The five largest current values (ties included) per variable, section, period,
    presentation and year."""
    return top_cells(_cells(spark, landing_dir), 5)


# ---------------------------------------------------------------- per-series windows

def year_over_year(cells: DataFrame) -> DataFrame:
    """Change of each valued cell from the same series' valued cell of the year before."""
    w = Window.partitionBy(*SERIES).orderBy("year")
    valued = cells.where(F.col("value").isNotNull())
    lagged = valued.select(*SERIES, "year", "value",
                           F.lag("year").over(w).alias("_py"),
                           F.lag("value").over(w).alias("previous_value"))
    found = lagged.where(F.col("_py") == F.col("year") - 1)
    change = F.col("value") - F.col("previous_value")
    pct = F.when(F.col("previous_value") != 0,
                 100 * change / F.abs(F.col("previous_value")))
    return found.select(*SERIES, "year", "value", "previous_value", change.alias("change"),
                        pct.alias("change_pct"))


def year_over_year_change(spark, landing_dir):
    """Absolute and percent change of each series from the previous year."""
    return year_over_year(_cells(spark, landing_dir))


def moving_average(cells: DataFrame, years: int = 3) -> DataFrame:
    """Trailing average over the years ``year - years + 1`` .. ``year`` by year value."""
    w = Window.partitionBy(*SERIES).orderBy("year").rangeBetween(-(years - 1), 0)
    return cells.select(*SERIES, "year", "value",
                        F.avg("value").over(w).alias(f"avg_{years}y"),
                        F.count("value").over(w).cast("int").alias(f"values_{years}y"))


def series_moving_average(spark, landing_dir):
    """Trailing three-year average of each series."""
    return moving_average(_cells(spark, landing_dir), 3)


def running_totals(cells: DataFrame) -> DataFrame:
    """Running total of each series' numbers up to and including each year."""
    w = Window.partitionBy(*SERIES).orderBy("year").rangeBetween(Window.unboundedPreceding, 0)
    return cells.select(*SERIES, "year", "value", F.sum("value").over(w).alias("running_total"))


def cumulative_values(spark, landing_dir):
    """Running total of each series over the years."""
    return running_totals(_cells(spark, landing_dir))


def completeness(cells: DataFrame) -> DataFrame:
    """Year span, present and valued years and missing years of each series."""
    g = cells.groupBy(*SERIES).agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count(F.lit(1)).cast("int").alias("years_present"),
        F.count("value").cast("int").alias("valued_years"),
        F.collect_set("year").alias("_years"))
    missing = F.array_except(F.sequence("first_year", "last_year"), F.col("_years"))
    return g.select(*SERIES, "first_year", "last_year", "years_present", "valued_years",
                    F.array_sort(missing).alias("missing_years"))


def series_completeness_gaps(spark, landing_dir):
    """Year span and missing years of each series."""
    return completeness(_cells(spark, landing_dir))


def interpolate_gaps(cells: DataFrame) -> DataFrame:
    """Fill every year between a series' first and last known point by linear interpolation.

    Known points (at most one per year) are gathered per series and each year looks up
    its neighbours with higher-order array functions, all on the JVM side.
    """
    known = cells.where(F.col("value").isNotNull())
    pts = known.groupBy(*SERIES).agg(
        F.array_sort(F.collect_list(F.struct("year", "value"))).alias("_pts"))
    years = pts.select(*SERIES, "_pts",
                       F.explode(F.sequence(F.col("_pts")[0]["year"],
                                            F.element_at("_pts", -1)["year"])).alias("year"))
    before = F.element_at(F.filter("_pts", lambda p: p["year"] <= F.col("year")), -1)
    after = F.filter("_pts", lambda p: p["year"] >= F.col("year"))[0]
    exact = before["year"] == F.col("year")
    interp = before["value"] + (after["value"] - before["value"]) * (
        (F.col("year") - before["year"]) / (after["year"] - before["year"]))
    return years.select(*SERIES, F.col("year").cast("int").alias("year"),
                        F.when(exact, before["value"]).otherwise(interp).alias("value"),
                        (~exact).alias("interpolated"))


def gap_interpolation(spark, landing_dir):
    """Series with inner gaps filled by straight-line interpolation."""
    return interpolate_gaps(_cells(spark, landing_dir))


def wide_by_year(cells: DataFrame, first: int = 2010, last: int = 2022) -> DataFrame:
    """One row per series, one column per year (conditional aggregation, no pivot pass)."""
    inside = cells.where(F.col("year").between(first, last))
    cols = [F.max(F.when(F.col("year") == y, F.col("value"))).alias(f"y{y}")
            for y in range(first, last + 1)]
    return inside.groupBy(*SERIES).agg(*cols)


def pivot_series_by_year(spark, landing_dir):
    """Series in wide form with columns y2010 .. y2022."""
    return wide_by_year(_cells(spark, landing_dir))


def robust_outliers(cells: DataFrame, threshold: float = 3.5, min_points: int = 5) -> DataFrame:
    """Cells whose number lies more than ``threshold`` scaled MADs from the series median."""
    w = Window.partitionBy(*SERIES)
    valued = cells.where(F.col("value").isNotNull())
    m = valued.select(*SERIES, "year", "value",
                      F.count("value").over(w).alias("_n"),
                      F.percentile("value", 0.5).over(w).alias("median"))
    m = m.where(F.col("_n") >= min_points)
    d = m.withColumn("_dev", F.abs(F.col("value") - F.col("median")))
    d = d.withColumn("mad", F.percentile("_dev", 0.5).over(w))
    score = F.col("_dev") / (F.lit(1.4826) * F.col("mad"))
    out = d.where(F.col("mad") > 0).withColumn("score", score).where(F.col("score") > threshold)
    return out.select(*SERIES, "year", "value", "median", "mad", "score")


def value_outliers_robust(spark, landing_dir):
    """Values far from their series' median in median absolute deviations."""
    return robust_outliers(_cells(spark, landing_dir))


def linear_trends(cells: DataFrame, base_year: int = 2010, target_year: int = 2023,
                  min_points: int = 5) -> DataFrame:
    """Least-squares line per series over its valued years, with a forecast and r2.

    Uses Spark's numerically stable regression aggregates.
    """
    x = (F.col("year") - base_year).cast("double")
    valued = cells.where(F.col("value").isNotNull()).select(*SERIES, x.alias("_x"),
                                                            F.col("value").alias("_y"))
    g = valued.groupBy(*SERIES).agg(
        F.count(F.lit(1)).cast("int").alias("points"),
        F.regr_intercept("_y", "_x").alias("level"),
        F.regr_slope("_y", "_x").alias("slope"),
        F.regr_r2("_y", "_x").alias("_r2"),
        F.var_pop("_y").alias("_vy"))
    g = g.where(F.col("points") >= min_points)
    return g.select(*SERIES, "points", "level", "slope",
                    (F.col("level") + (target_year - base_year) * F.col("slope")).alias(
                        f"forecast_{target_year}"),
                    F.when(F.col("_vy") != 0, F.col("_r2")).alias("r2"))


def series_trend_forecast(spark, landing_dir):
    """Straight-line trend of every series and its 2023 forecast."""
    return linear_trends(_cells(spark, landing_dir))


# ---------------------------------------------------------------- periods

def _latest_period_codes(periods: DataFrame) -> DataFrame:
    """frequency_id and type_id of each period from its newest run (least pair if
    several, NULL lowest); one window pass over the period dictionary."""
    w = Window.partitionBy("period_id").orderBy(
        F.col("run_time").desc(), F.col("frequency_id").asc_nulls_first(),
        F.col("type_id").asc_nulls_first())
    return (periods.select("period_id", "frequency_id", "type_id",
                           F.row_number().over(w).alias("_rank"))
            .where(F.col("_rank") == 1).drop("_rank"))


# Sub-annual single-period frequencies and how many periods make a year.
SUBANNUAL_PERIODS_PER_YEAR = {"2": 2, "3": 4, "4": 12}


def annual_totals(cells: DataFrame, periods: DataFrame) -> DataFrame:
    """Annual totals of half-year, quarterly and monthly series with every period valued."""
    codes = _latest_period_codes(periods).where(
        (F.col("type_id") == "1") & F.col("frequency_id").isin(*SUBANNUAL_PERIODS_PER_YEAR))
    sub = cells.join(codes.select("period_id", "frequency_id"), "period_id")
    base = [c for c in SERIES if c != "period_id"]
    expected = F.create_map(*[x for k, v in SUBANNUAL_PERIODS_PER_YEAR.items()
                              for x in (F.lit(k), F.lit(v))])
    g = sub.groupBy(*base, "year", "frequency_id").agg(
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("period_id"))).cast("int")
        .alias("periods"),
        F.sum("value").alias("_sum"))
    total = F.when(F.col("periods") == expected[F.col("frequency_id")], F.col("_sum"))
    return g.select(*base, "year", "frequency_id", "periods", total.alias("annual_total"))


def annualize_subannual_series(spark, landing_dir):
    """Annual totals of sub-annual series whose year is complete."""
    return annual_totals(_cells(spark, landing_dir),
                         landing_table(spark, landing_dir, "periods"))


def seasonal_factors(cells: DataFrame, periods: DataFrame) -> DataFrame:
    """Average month/annual-mean ratio per monthly series and month over complete years."""
    months = (periods.where((F.col("frequency_id") == "4") & (F.col("type_id") == "1"))
              .select("period_id").distinct())
    base = [c for c in SERIES if c != "period_id"]
    valued = cells.where(F.col("value").isNotNull()).join(months, "period_id", "left_semi")
    w = Window.partitionBy(*base, "year")
    y = valued.select(*base, "period_id", "year", "value",
                      F.count(F.lit(1)).over(w).alias("_months"),
                      F.avg("value").over(w).alias("_mean"))
    y = y.where((F.col("_months") == 12) & (F.col("_mean") != 0))
    ratios = y.select(*base, "period_id", (F.col("value") / F.col("_mean")).alias("_ratio"))
    return ratios.groupBy(*base, "period_id").agg(
        F.count(F.lit(1)).cast("int").alias("years"), F.avg("_ratio").alias("factor"))


def monthly_seasonal_factors(spark, landing_dir):
    """Seasonal factor of each month of every monthly series."""
    return seasonal_factors(_cells(spark, landing_dir),
                            landing_table(spark, landing_dir, "periods"))


# ---------------------------------------------------------------- approximations and samples

def value_quantiles(cells: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p90, p99 per variable from a mergeable quantile sketch (rank error 1/accuracy)."""
    valued = cells.where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    g = valued.groupBy("variable_id").agg(F.count(F.lit(1)).alias("cells"), q.alias("_q"))
    return g.select("variable_id", "cells", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_value_quantiles(spark, landing_dir):
    """Approximate median and upper quantiles of current values per variable."""
    return value_quantiles(_cells(spark, landing_dir))


def hash_sample(cells: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each cell independently with probability ``fraction``.

    The draw is a hash of the seed and the cell's address, so it does not depend on
    partitioning or task order: the same seed and input give the same rows.
    """
    h = null_safe_hash(F.lit(seed), *ADDRESS)
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return cells.where(u < fraction).select(*ADDRESS, "value")


def stratified_observation_sample(spark, landing_dir, seed: int = 7):
    """About one percent of current cells from every variable, repeatable by seed."""
    return hash_sample(_cells(spark, landing_dir), 0.01, seed)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ADDR = ", ".join(ADDRESS_COLUMNS)
_SER = ", ".join(SERIES_COLUMNS)

# Current cells: per address the rows of its newest run, the greatest plain-decimal number.
CURRENT_CELLS_SQL_CTE = f"""
WITH r AS (
  SELECT {_ADDR}, run_time,
         CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trim(value) AS DOUBLE) END AS num,
         max(run_time) OVER (PARTITION BY {_ADDR}) AS newest
  FROM observations WHERE regexp_full_match(year_id, '[0-9]{{4}}')
), cells AS (
  SELECT {_ADDR}, max(num) AS value, CAST(year_id AS INTEGER) AS year
  FROM r WHERE run_time = newest GROUP BY {_ADDR}
)
"""

VARIABLE_YEAR_TOTALS_SQL = CURRENT_CELLS_SQL_CTE + """
SELECT variable_id, section_id, period_id, presentation_id, year, count(*) AS cells,
       count(value) AS valued, sum(value) AS total, min(value) AS minimum,
       max(value) AS maximum, avg(value) AS mean
FROM cells GROUP BY variable_id, section_id, period_id, presentation_id, year
"""

YEAR_OVER_YEAR_CHANGE_SQL = CURRENT_CELLS_SQL_CTE + f"""
, v AS (SELECT {_SER}, year, value FROM cells WHERE value IS NOT NULL)
SELECT {", ".join(f"c.{k}" for k in SERIES_COLUMNS)}, c.year, c.value, p.value AS previous_value,
       c.value - p.value AS change,
       CASE WHEN p.value <> 0 THEN 100 * (c.value - p.value) / abs(p.value) END AS change_pct
FROM v c JOIN v p
  ON {" AND ".join(f"c.{k} IS NOT DISTINCT FROM p.{k}" for k in SERIES_COLUMNS)}
 AND p.year = c.year - 1
"""

SERIES_MOVING_AVERAGE_SQL = CURRENT_CELLS_SQL_CTE + f"""
SELECT {_SER}, year, value,
       avg(value) OVER w AS avg_3y, CAST(count(value) OVER w AS INTEGER) AS values_3y
FROM cells WINDOW w AS (PARTITION BY {_SER} ORDER BY year RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

CUMULATIVE_VALUES_SQL = CURRENT_CELLS_SQL_CTE + f"""
SELECT {_SER}, year, value,
       sum(value) OVER (PARTITION BY {_SER} ORDER BY year
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM cells
"""

SERIES_COMPLETENESS_GAPS_SQL = CURRENT_CELLS_SQL_CTE + f"""
SELECT {_SER}, min(year) AS first_year, max(year) AS last_year,
       CAST(count(*) AS INTEGER) AS years_present, CAST(count(value) AS INTEGER) AS valued_years,
       list_sort(list_filter(range(min(year), max(year) + 1),
                             lambda y: NOT list_contains(list(year), y))) AS missing_years
FROM cells GROUP BY {_SER}
"""

PIVOT_SERIES_BY_YEAR_SQL = CURRENT_CELLS_SQL_CTE + f"""
SELECT {_SER}, {", ".join(f"max(CASE WHEN year = {y} THEN value END) AS y{y}" for y in range(2010, 2023))}
FROM cells WHERE year BETWEEN 2010 AND 2022 GROUP BY {_SER}
"""

TOP_MEMBERS_BY_VALUE_SQL = CURRENT_CELLS_SQL_CTE + f"""
SELECT * FROM (
  SELECT {_ADDR}, value, CAST(rank() OVER (PARTITION BY variable_id, section_id, period_id,
         presentation_id, year ORDER BY value DESC) AS INTEGER) AS rank
  FROM cells WHERE value IS NOT NULL) t
WHERE rank <= 5
"""

SLOT_ROLLUP_CUBE_SQL = CURRENT_CELLS_SQL_CTE + """
SELECT CAST(4 - (grouping(variable_id) + grouping(year) + grouping(slot_key_1)
                 + grouping(slot_key_2)) AS INTEGER) AS level,
       variable_id, year, slot_key_1, slot_key_2, count(*) AS cells, sum(value) AS total
FROM (SELECT variable_id, year, dimension_id_1 || position_id_1 AS slot_key_1,
             dimension_id_2 || position_id_2 AS slot_key_2, value
      FROM cells WHERE value IS NOT NULL) v
GROUP BY ROLLUP (variable_id, year, slot_key_1, slot_key_2)
"""

MEMBER_SHARE_OF_TOTAL_SQL = CURRENT_CELLS_SQL_CTE + f"""
SELECT {_ADDR}, value, group_total,
       CASE WHEN group_total <> 0 THEN value / group_total END AS share
FROM (SELECT *, sum(value) OVER (PARTITION BY {", ".join(c for c in ADDRESS_COLUMNS if c != "position_id_1")}) AS group_total
      FROM cells WHERE value IS NOT NULL) t
"""

GAP_INTERPOLATION_SQL = CURRENT_CELLS_SQL_CTE + f"""
, known AS (SELECT {_SER}, year, value FROM cells WHERE value IS NOT NULL),
span AS (SELECT {_SER}, min(year) AS lo, max(year) AS hi FROM known GROUP BY {_SER}),
years AS (SELECT {_SER}, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS year FROM span),
nb AS (
  SELECT y.*,
    (SELECT max(k.year) FROM known k WHERE {" AND ".join(f"k.{c} IS NOT DISTINCT FROM y.{c}" for c in SERIES_COLUMNS)} AND k.year <= y.year) AS y0,
    (SELECT min(k.year) FROM known k WHERE {" AND ".join(f"k.{c} IS NOT DISTINCT FROM y.{c}" for c in SERIES_COLUMNS)} AND k.year >= y.year) AS y1
  FROM years y)
SELECT {", ".join(f"nb.{c}" for c in SERIES_COLUMNS)}, nb.year,
       CASE WHEN nb.y0 = nb.year THEN k0.value
            ELSE k0.value + (k1.value - k0.value) * (nb.year - nb.y0) / (nb.y1 - nb.y0) END AS value,
       nb.y0 <> nb.year AS interpolated
FROM nb
JOIN known k0 ON {" AND ".join(f"k0.{c} IS NOT DISTINCT FROM nb.{c}" for c in SERIES_COLUMNS)} AND k0.year = nb.y0
JOIN known k1 ON {" AND ".join(f"k1.{c} IS NOT DISTINCT FROM nb.{c}" for c in SERIES_COLUMNS)} AND k1.year = nb.y1
"""

VALUE_OUTLIERS_ROBUST_SQL = CURRENT_CELLS_SQL_CTE + f"""
, m AS (SELECT {_SER}, year, value, count(value) OVER s AS n,
               quantile_cont(value, 0.5) OVER s AS median
        FROM cells WHERE value IS NOT NULL WINDOW s AS (PARTITION BY {_SER})),
d AS (SELECT *, quantile_cont(abs(value - median), 0.5) OVER (PARTITION BY {_SER}) AS mad
      FROM m WHERE n >= 5)
SELECT {_SER}, year, value, median, mad, abs(value - median) / (1.4826 * mad) AS score
FROM d WHERE mad > 0 AND abs(value - median) / (1.4826 * mad) > 3.5
"""

SERIES_TREND_FORECAST_SQL = CURRENT_CELLS_SQL_CTE + f"""
SELECT {_SER}, CAST(count(*) AS INTEGER) AS points,
       regr_intercept(value, year - 2010) AS level, regr_slope(value, year - 2010) AS slope,
       regr_intercept(value, year - 2010) + 13 * regr_slope(value, year - 2010) AS forecast_2023,
       CASE WHEN var_pop(value) <> 0 THEN regr_r2(value, year - 2010) END AS r2
FROM cells WHERE value IS NOT NULL GROUP BY {_SER} HAVING count(*) >= 5
"""

_BASE = ", ".join(c for c in SERIES_COLUMNS if c != "period_id")

ANNUALIZE_SUBANNUAL_SERIES_SQL = CURRENT_CELLS_SQL_CTE + f"""
, codes AS (
  SELECT period_id, frequency_id, type_id FROM (
    SELECT *, row_number() OVER (PARTITION BY period_id ORDER BY run_time DESC,
                                 frequency_id ASC NULLS FIRST, type_id ASC NULLS FIRST) AS rn
    FROM periods) t WHERE rn = 1),
sub AS (
  SELECT cells.*, codes.frequency_id FROM cells JOIN codes USING (period_id)
  WHERE codes.type_id = '1' AND codes.frequency_id IN ('2', '3', '4'))
SELECT {_BASE}, year, frequency_id,
       CAST(count(DISTINCT CASE WHEN value IS NOT NULL THEN period_id END) AS INTEGER) AS periods,
       CASE WHEN count(DISTINCT CASE WHEN value IS NOT NULL THEN period_id END)
                 = CASE frequency_id WHEN '2' THEN 2 WHEN '3' THEN 4 ELSE 12 END
            THEN sum(value) END AS annual_total
FROM sub GROUP BY {_BASE}, year, frequency_id
"""

MONTHLY_SEASONAL_FACTORS_SQL = CURRENT_CELLS_SQL_CTE + f"""
, months AS (SELECT DISTINCT period_id FROM periods WHERE frequency_id = '4' AND type_id = '1'),
y AS (SELECT {_BASE}, period_id, year, value,
             count(*) OVER w AS n, avg(value) OVER w AS mean
      FROM cells WHERE value IS NOT NULL AND period_id IN (SELECT period_id FROM months)
      WINDOW w AS (PARTITION BY {_BASE}, year))
SELECT {_BASE}, period_id, CAST(count(*) AS INTEGER) AS years, avg(value / mean) AS factor
FROM y WHERE n = 12 AND mean <> 0 GROUP BY {_BASE}, period_id
"""
