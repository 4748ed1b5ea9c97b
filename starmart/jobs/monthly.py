"""Jobs that add one monthly file after another to stored summaries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.common import CLEAN_ARRIVALS_CTE, raw, sas_date_sql
from starmart.plans import cleaning, monthly
from starmart.session import new_work_dir


def _summaries(spark: SparkSession, root: str, summarize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Summaries of all file months, each made from its own records. Exact repeats share their month."""
    arrivals, out = raw(spark, root, "arrivals"), new_work_dir(spark, "monthly")
    monthly.split_by_month(arrivals, f"{out}/delivered")
    for month in monthly.file_months(arrivals):
        clean = cleaning.clean_arrivals(monthly.read_month(spark, f"{out}/delivered", month))
        monthly.store_summary(summarize(clean), f"{out}/summaries", month)
    return monthly.read_summaries(spark, f"{out}/summaries")


def year_to_date_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals, stays and travellers per residence country for the year so far, after each monthly file."""
    return monthly.year_to_date(_summaries(spark, root, monthly.origin_summary))


def monthly_drift_check(spark: SparkSession, root: str) -> DataFrame:
    """Columns whose values have shifted from one monthly file to the next."""
    return monthly.drift(_summaries(spark, root, monthly.value_summary))


# Counts of distinct travellers are exact here.
YEAR_TO_DATE_BY_ORIGIN_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE},
f AS (SELECT i94yr, i94mon, CASE WHEN NOT isnan(i94res) THEN i94res END AS country_code,
             {sas_date_sql('arrdate')} AS arrived, {sas_date_sql('depdate')} AS left_on,
             CASE WHEN NOT isnan(admnum) THEN admnum END AS admnum
      FROM clean WHERE NOT isnan(i94yr) AND NOT isnan(i94mon)),
m AS (SELECT DISTINCT i94yr, i94mon FROM f)
SELECT CAST(m.i94yr AS INTEGER) AS i94yr, CAST(m.i94mon AS INTEGER) AS i94mon, country_code,
       count(*) AS arrivals, count(*) FILTER (WHERE left_on >= arrived) AS stays,
       avg(left_on - arrived) FILTER (WHERE left_on >= arrived) AS mean_stay_days,
       count(DISTINCT admnum) AS approx_travellers
FROM m JOIN f ON f.i94yr = m.i94yr AND f.i94mon <= m.i94mon
GROUP BY 1, 2, 3
"""
