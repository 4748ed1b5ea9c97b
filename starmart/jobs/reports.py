"""Report jobs: arrivals by time, origin, port, state, visa, stay and climate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.common import (
    CLEAN_ARRIVALS_CTE,
    CLEAN_TEMPERATURES_CTE,
    clean_arrivals,
    clean_demographics,
    clean_temperatures,
    normalize_sql,
    raw,
    sas_date_sql,
)
from starmart.plans import analytics, climate, demographics, modeling, release
from starmart.session import new_work_dir
from starmart.sources.files import read_parquet, sink_parquet


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return modeling.fact_immigration(clean_arrivals(spark, root))


# ------------------------------------------------------------------ time


def arrivals_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per calendar month of the arrival date (late records in the month they arrived)."""
    return analytics.arrivals_by_period(_fact(spark, root))


ARRIVALS_BY_PERIOD_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE},
d AS (SELECT {sas_date_sql('arrdate')} AS arrdate FROM clean)
SELECT CAST(year(arrdate) AS INTEGER) AS arrival_year,
       CAST(month(arrdate) AS INTEGER) AS arrival_month,
       CAST(count(*) AS BIGINT) AS arrivals
FROM d GROUP BY 1, 2
"""


def arrivals_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per ISO week, keyed by the week's Monday."""
    return analytics.arrivals_by_week(_fact(spark, root))


ARRIVALS_BY_WEEK_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE},
d AS (SELECT {sas_date_sql('arrdate')} AS arrdate FROM clean),
w AS (SELECT CAST(date_trunc('week', arrdate) AS DATE) AS week_start FROM d)
SELECT week_start, CAST(weekofyear(week_start) AS INTEGER) AS iso_week,
       CAST(count(*) AS BIGINT) AS arrivals
FROM w GROUP BY 1
"""


def arrivals_by_visa_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per class of admission and weekday of arrival."""
    return analytics.arrivals_by_visa_weekday(clean_arrivals(spark, root))


ARRIVALS_BY_VISA_WEEKDAY_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE}
SELECT visatype AS visa_type,
       CAST(dayofweek({sas_date_sql('arrdate')}) + 1 AS INTEGER) AS arrival_weekday,
       CAST(count(*) AS BIGINT) AS arrivals
FROM clean GROUP BY 1, 2
"""


# ---------------------------------------------------------------- origin


def arrivals_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Travellers per residence country with its label."""
    return analytics.arrivals_by_origin(clean_arrivals(spark, root), raw(spark, root, "country_codes"))


ARRIVALS_BY_ORIGIN_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE},
c AS (SELECT i94res, count(*) AS arrivals FROM clean GROUP BY 1)
SELECT c.i94res AS country_code, k.Name AS country_name, CAST(c.arrivals AS BIGINT) AS arrivals
FROM c LEFT JOIN country_codes k ON CAST(k.code AS DOUBLE) = c.i94res
"""


def gender_mix_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Gender mix of arrivals per residence country."""
    return analytics.gender_mix_by_origin(clean_arrivals(spark, root))


GENDER_MIX_BY_ORIGIN_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE}
SELECT i94res AS country_code,
       CAST(count(*) FILTER (WHERE gender = 'M') AS BIGINT) AS male,
       CAST(count(*) FILTER (WHERE gender = 'F') AS BIGINT) AS female,
       CAST(count(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F')) AS BIGINT) AS other,
       CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS unknown
FROM clean GROUP BY 1
"""


def top_origin_countries_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The five residence countries sending most travellers in each file month."""
    return analytics.top_origin_countries_by_month(
        clean_arrivals(spark, root), raw(spark, root, "country_codes")
    )


TOP_ORIGIN_COUNTRIES_BY_MONTH_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE},
c AS (SELECT CAST(trunc(i94mon) AS INTEGER) AS i94mon, i94res AS country_code, count(*) AS arrivals
      FROM clean WHERE i94mon IS NOT NULL AND i94res IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY i94mon ORDER BY arrivals DESC, country_code ASC) AS rank FROM c)
SELECT r.i94mon, CAST(r.rank AS INTEGER) AS rank, r.country_code, k.Name AS country_name,
       CAST(r.arrivals AS BIGINT) AS arrivals
FROM r LEFT JOIN country_codes k ON CAST(k.code AS DOUBLE) = r.country_code
WHERE r.rank <= 5
"""


def arrivals_climate_report(spark: SparkSession, root: str) -> DataFrame:
    """Travellers per residence country with the country's name and mean historical temperature."""
    return analytics.arrivals_climate_report(
        clean_arrivals(spark, root), raw(spark, root, "country_codes"), clean_temperatures(spark, root)
    )


ARRIVALS_CLIMATE_REPORT_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE}, {CLEAN_TEMPERATURES_CTE},
c AS (SELECT i94res, count(*) AS arrivals FROM clean GROUP BY 1),
t AS (SELECT {normalize_sql('Country')} AS country,
             CAST(sum(CAST(AverageTemperature AS DECIMAL(38, 6))) AS DOUBLE) / count(*) AS average_temperature
      FROM clean_temps GROUP BY 1)
SELECT c.i94res AS country_code, k.Name AS country_name, t.average_temperature,
       CAST(c.arrivals AS BIGINT) AS arrivals
FROM c LEFT JOIN country_codes k ON CAST(k.code AS DOUBLE) = c.i94res
LEFT JOIN t ON t.country = {normalize_sql('k.Name')}
"""


def arrivals_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals and climate of origin by month, residence country and visa type, with every subtotal."""
    return analytics.arrivals_dashboard(
        clean_arrivals(spark, root), raw(spark, root, "country_codes"), clean_temperatures(spark, root)
    )


ARRIVALS_DASHBOARD_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE}, {CLEAN_TEMPERATURES_CTE},
t AS (SELECT {normalize_sql('Country')} AS country, avg(AverageTemperature) AS temperature FROM clean_temps GROUP BY 1),
a AS (SELECT coalesce(year(d) * 100 + month(d), 0) AS month, coalesce(res, -1e9) AS res, k.Name AS name,
             visatype, t.temperature
      FROM (SELECT {sas_date_sql('arrdate')} AS d, CASE WHEN NOT isnan(i94res) THEN i94res END AS res, visatype FROM clean)
      LEFT JOIN country_codes k ON CAST(k.code AS DOUBLE) = res
      LEFT JOIN t ON t.country = {normalize_sql('k.Name')})
SELECT grouping(month) = 0 AS by_month, grouping(res) = 0 AS by_country, grouping(visatype) = 0 AS by_visa,
       CAST(nullif(month, 0) // 100 AS INTEGER) AS arrival_year,
       CAST(nullif(month, 0) % 100 AS INTEGER) AS arrival_month,
       nullif(res, -1e9) AS country_code,
       CASE WHEN grouping(res) = 0 THEN max(name) END AS country_name,
       visatype AS visa_type, CAST(count(*) AS BIGINT) AS arrivals, avg(temperature) AS origin_temperature
FROM a GROUP BY CUBE (month, res, visatype)
"""


def warmest_origin_countries(spark: SparkSession, root: str) -> DataFrame:
    """The ten residence countries with the warmest climate and the travellers they send."""
    return analytics.warmest_origin_countries(arrivals_climate_report(spark, root))


WARMEST_ORIGIN_COUNTRIES_SQL = f"""
WITH r AS ({ARRIVALS_CLIMATE_REPORT_SQL}),
ranked AS (SELECT *, row_number() OVER (ORDER BY average_temperature DESC, country_code ASC) AS rank
           FROM r WHERE average_temperature IS NOT NULL)
SELECT CAST(rank AS INTEGER) AS rank, country_code, country_name, average_temperature, arrivals
FROM ranked WHERE rank <= 10
"""


def stay_length_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Length of stay per residence country for travellers with a recorded departure."""
    return analytics.stay_length_by_country(clean_arrivals(spark, root))


STAY_LENGTH_BY_COUNTRY_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE},
s AS (SELECT i94res, datediff('day', {sas_date_sql('arrdate')}, {sas_date_sql('depdate')}) AS stay
      FROM clean WHERE i94res IS NOT NULL)
SELECT i94res AS country_code,
       CAST(count(*) FILTER (WHERE stay >= 0) AS BIGINT) AS stays,
       avg(stay) FILTER (WHERE stay >= 0) AS avg_stay_days,
       CAST(max(stay) FILTER (WHERE stay >= 0) AS INTEGER) AS max_stay_days,
       CAST(count(*) FILTER (WHERE stay < 0) AS BIGINT) AS invalid_stays
FROM s GROUP BY 1
"""


def overstay_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Travellers who left after, or had not left by 2017-06-30 after, their admitted-until date."""
    return analytics.overstay_candidates(clean_arrivals(spark, root))


OVERSTAY_CANDIDATES_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE},
s AS (SELECT cicid, admnum,
             CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}')
                  THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS admitted_until,
             {sas_date_sql('depdate')} AS departure_date
      FROM clean)
SELECT cicid, admnum, admitted_until, departure_date,
       CAST(datediff('day', admitted_until, coalesce(departure_date, DATE '2017-06-30')) AS INTEGER) AS overstay_days
FROM s
WHERE admitted_until IS NOT NULL AND coalesce(departure_date, DATE '2017-06-30') > admitted_until
"""


def age_profile_by_visa_category(spark: SparkSession, root: str) -> DataFrame:
    """Age profile of travellers per visa category."""
    return analytics.age_profile_by_visa_category(clean_arrivals(spark, root))


AGE_PROFILE_BY_VISA_CATEGORY_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE},
a AS (SELECT CASE WHEN NOT isnan(i94visa) THEN CAST(trunc(i94visa) AS INTEGER) END AS i94visa,
             i94bir, i94bir BETWEEN 0 AND 120 AND NOT isnan(i94bir) AS ok FROM clean)
SELECT i94visa, CAST(count(*) AS BIGINT) AS travellers,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS valid_ages,
       avg(i94bir) FILTER (WHERE ok) AS avg_age,
       min(i94bir) FILTER (WHERE ok) AS min_age,
       max(i94bir) FILTER (WHERE ok) AS max_age,
       CAST(count(*) FILTER (WHERE ok IS NULL OR NOT ok) AS BIGINT) AS invalid_ages
FROM a GROUP BY 1
"""


# ------------------------------------------------------------ ports, states


def arrivals_by_port_month(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port of admission and file month."""
    return analytics.arrivals_by_port_month(clean_arrivals(spark, root))


ARRIVALS_BY_PORT_MONTH_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE}
SELECT i94port, CAST(trunc(i94mon) AS INTEGER) AS i94mon, CAST(count(*) AS BIGINT) AS arrivals
FROM clean WHERE i94mon IS NOT NULL GROUP BY 1, 2
"""


def airline_share_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Each airline's share of arrivals at each port."""
    return analytics.airline_share_by_port(clean_arrivals(spark, root))


AIRLINE_SHARE_BY_PORT_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE},
c AS (SELECT i94port, airline, count(*) AS arrivals FROM clean
      WHERE i94port IS NOT NULL AND airline IS NOT NULL GROUP BY 1, 2)
SELECT i94port, airline, CAST(arrivals AS BIGINT) AS arrivals,
       arrivals / sum(arrivals) OVER (PARTITION BY i94port) AS share
FROM c
"""


def arrivals_by_port_label(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port label, unknown ports under 'Other'."""
    return analytics.arrivals_by_port_label(clean_arrivals(spark, root), raw(spark, root, "codebook"))


ARRIVALS_BY_PORT_LABEL_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE},
p AS (SELECT DISTINCT code, rtrim(label) AS label FROM codebook WHERE variable = 'i94port')
SELECT CASE WHEN c.i94port IS NULL THEN NULL ELSE coalesce(p.label, 'Other') END AS port_label,
       CAST(count(*) AS BIGINT) AS arrivals
FROM clean c LEFT JOIN p ON p.code = c.i94port GROUP BY 1
"""


def decode_travel_mode(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per travel-mode label."""
    return analytics.decode_travel_mode(clean_arrivals(spark, root), raw(spark, root, "codebook"))


DECODE_TRAVEL_MODE_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE},
m AS (SELECT DISTINCT code, rtrim(label) AS label FROM codebook WHERE variable = 'i94mode')
SELECT CASE WHEN c.i94mode IS NULL OR isnan(c.i94mode) THEN NULL ELSE coalesce(m.label, 'Other') END AS mode_label,
       CAST(count(*) AS BIGINT) AS arrivals
FROM clean c LEFT JOIN m
  ON NOT isnan(c.i94mode) AND c.i94mode = floor(c.i94mode)
     AND m.code = CAST(CAST(c.i94mode AS BIGINT) AS VARCHAR)
GROUP BY 1
"""


def decode_state_address(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per US state label, invalid codes under the catch-all label."""
    return analytics.decode_state_address(clean_arrivals(spark, root), raw(spark, root, "codebook"))


DECODE_STATE_ADDRESS_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE},
s AS (SELECT DISTINCT code, rtrim(label) AS label FROM codebook WHERE variable = 'i94addr'),
o AS (SELECT max(label) AS other FROM s WHERE code = '99')
SELECT CASE WHEN c.i94addr IS NULL THEN NULL ELSE coalesce(s.label, (SELECT other FROM o)) END AS state_label,
       CAST(count(*) AS BIGINT) AS arrivals
FROM clean c LEFT JOIN s ON s.code = c.i94addr GROUP BY 1
"""


def arrivals_by_state_population(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per US state against the state's city population."""
    demo = modeling.dim_demographics(clean_demographics(spark, root))
    return analytics.arrivals_by_state_population(
        clean_arrivals(spark, root), raw(spark, root, "codebook"), demo
    )


# --------------------------------------------------------------- approx


def approx_distinct_travellers_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct admission numbers per residence country."""
    return analytics.approx_distinct_travellers_by_origin(clean_arrivals(spark, root))


def approx_stay_quantiles_by_visa(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of stay length per class of admission."""
    return analytics.approx_stay_quantiles_by_visa(clean_arrivals(spark, root))


def approx_top_ports(spark: SparkSession, root: str) -> DataFrame:
    """Ports carrying at least one percent of arrivals."""
    return analytics.approx_top_ports(clean_arrivals(spark, root))


# --------------------------------------------------------------- climate


def country_mean_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Mean historical temperature per normalized country name."""
    return modeling.country_mean_temperature(clean_temperatures(spark, root))


COUNTRY_MEAN_TEMPERATURE_SQL = f"""
WITH {CLEAN_TEMPERATURES_CTE}
SELECT {normalize_sql('Country')} AS country,
       CAST(sum(CAST(AverageTemperature AS DECIMAL(38, 6))) AS DOUBLE) / count(*) AS average_temperature,
       CAST(count(*) AS BIGINT) AS readings
FROM clean_temps GROUP BY 1
"""


def country_monthly_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Typical temperature per country and calendar month."""
    return climate.country_monthly_climatology(clean_temperatures(spark, root))


COUNTRY_MONTHLY_CLIMATOLOGY_SQL = f"""
WITH {CLEAN_TEMPERATURES_CTE}
SELECT {normalize_sql('Country')} AS country, CAST(month(dt) AS INTEGER) AS month,
       CAST(sum(CAST(AverageTemperature AS DECIMAL(38, 6))) AS DOUBLE) / count(*) AS average_temperature,
       CAST(count(*) AS BIGINT) AS readings
FROM clean_temps GROUP BY 1, 2
"""


def country_temperature_trend(spark: SparkSession, root: str) -> DataFrame:
    """Warming trend per country since 1900, degrees per century."""
    return climate.country_temperature_trend(clean_temperatures(spark, root))


COUNTRY_TEMPERATURE_TREND_SQL = f"""
WITH {CLEAN_TEMPERATURES_CTE}
SELECT {normalize_sql('Country')} AS country,
       100 * regr_slope(AverageTemperature, year(dt) + (month(dt) - 1) / 12.0) AS slope_per_century,
       CAST(count(*) AS BIGINT) AS readings
FROM clean_temps WHERE dt >= DATE '1900-01-01' GROUP BY 1
"""


def city_temperature_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Recent (2001-2015) minus baseline (1951-1980) mean temperature per city."""
    return climate.city_temperature_anomaly(clean_temperatures(spark, root))


CITY_TEMPERATURE_ANOMALY_SQL = f"""
WITH {CLEAN_TEMPERATURES_CTE},
a AS (SELECT City, Country,
             avg(AverageTemperature) FILTER (WHERE dt BETWEEN DATE '1951-01-01' AND DATE '1980-12-01') AS baseline,
             avg(AverageTemperature) FILTER (WHERE dt BETWEEN DATE '2001-01-01' AND DATE '2015-12-01') AS recent
      FROM clean_temps GROUP BY 1, 2)
SELECT City, Country, baseline, recent, recent - baseline AS anomaly FROM a
"""


# ------------------------------------------------------------ demographics


def foreign_born_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-born share of the city population per state, each city counted once."""
    return demographics.foreign_born_share_by_state(
        modeling.dim_demographics(clean_demographics(spark, root))
    )


def race_share_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Share of each race group in each city's population."""
    return demographics.race_share_by_city(modeling.dim_demographics(clean_demographics(spark, root)))


_CLEAN_DEMOGRAPHICS_CTE = """
demo AS (
    SELECT City AS city, State AS state, StateCode AS state_code, Race AS race,
           TotalPopulation AS total_population, ForeignBorn AS foreign_born, Count AS count
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY City, State, StateCode, Race
            ORDER BY MedianAge ASC NULLS LAST, MalePopulation ASC NULLS LAST,
                     FemalePopulation ASC NULLS LAST, TotalPopulation ASC NULLS LAST,
                     NumberOfVeterans ASC NULLS LAST, ForeignBorn ASC NULLS LAST,
                     AverageHouseholdSize ASC NULLS LAST, Count ASC NULLS LAST) AS rn
        FROM city_demographics
        WHERE MalePopulation IS NOT NULL AND FemalePopulation IS NOT NULL
          AND NumberOfVeterans IS NOT NULL AND ForeignBorn IS NOT NULL
          AND AverageHouseholdSize IS NOT NULL AND NOT isnan(AverageHouseholdSize)
    ) WHERE rn = 1
)"""

FOREIGN_BORN_SHARE_BY_STATE_SQL = f"""
WITH {_CLEAN_DEMOGRAPHICS_CTE},
c AS (SELECT city, state, state_code, max(total_population) AS tp, max(foreign_born) AS fb
      FROM demo GROUP BY 1, 2, 3),
s AS (SELECT state_code, count(*) AS cities, sum(tp) AS population, sum(fb) AS foreign_born
      FROM c GROUP BY 1)
SELECT state_code, CAST(cities AS BIGINT) AS cities, CAST(population AS BIGINT) AS population,
       CAST(foreign_born AS BIGINT) AS foreign_born,
       CASE WHEN population <> 0 THEN foreign_born / population END AS share
FROM s
"""

RACE_SHARE_BY_CITY_SQL = f"""
WITH {_CLEAN_DEMOGRAPHICS_CTE}
SELECT city, state, state_code, race, count,
       CASE WHEN total_population <> 0 THEN count / total_population END AS share
FROM demo
"""

ARRIVALS_BY_STATE_POPULATION_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE}, {_CLEAN_DEMOGRAPHICS_CTE},
states AS (SELECT DISTINCT code AS state_code FROM codebook WHERE variable = 'i94addr' AND code <> '99'),
a AS (SELECT i94addr AS state_code, count(*) AS arrivals FROM clean GROUP BY 1),
c AS (SELECT city, state, state_code, max(total_population) AS tp FROM demo GROUP BY 1, 2, 3),
p AS (SELECT state_code, sum(tp) AS population FROM c GROUP BY 1)
SELECT s.state_code, CAST(coalesce(a.arrivals, 0) AS BIGINT) AS arrivals,
       CAST(p.population AS BIGINT) AS population,
       CASE WHEN p.population > 0 THEN coalesce(a.arrivals, 0) * 100000.0 / p.population END AS arrivals_per_100k
FROM states s LEFT JOIN a ON a.state_code = s.state_code LEFT JOIN p ON p.state_code = s.state_code
"""


def arrivals_by_port_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port of admission and weekday, to size staffing."""
    return analytics.arrivals_by_port_weekday(clean_arrivals(spark, root))


ARRIVALS_BY_PORT_WEEKDAY_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE}
SELECT i94port, CAST(dayofweek({sas_date_sql('arrdate')}) + 1 AS INTEGER) AS arrival_weekday, count(*) AS arrivals
FROM clean GROUP BY 1, 2
"""


def visitors_present_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Visitors present per state and day of 2016."""
    return analytics.visitors_present_by_day(clean_arrivals(spark, root), dt.date(2016, 1, 1), dt.date(2016, 12, 31))


VISITORS_PRESENT_BY_DAY_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE},
stays AS (SELECT i94addr AS state_code, {sas_date_sql('arrdate')} AS a, {sas_date_sql('depdate')} AS d FROM clean),
days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2016-01-01', DATE '2017-01-01', INTERVAL 1 DAY)),
states AS (SELECT DISTINCT state_code FROM stays)
SELECT s.state_code, days.day,
       count(*) FILTER (WHERE t.a <= days.day AND t.d > days.day) AS present,
       count(*) FILTER (WHERE t.a <= days.day AND t.a IS NOT NULL AND t.d IS NULL) AS no_departure
FROM states s CROSS JOIN days JOIN stays t ON t.state_code IS NOT DISTINCT FROM s.state_code
GROUP BY 1, 2
"""


def home_climate_at_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Each arrival with its home country's temperature in the season of travel, as known by then."""
    # The search reads the arrivals twice; stored, they are cleaned once.
    stored = f"{new_work_dir(spark, 'home_climate')}/arrivals"
    sink_parquet(_fact(spark, root).select("cicid", "arrdate", "country_residence_code"), stored)
    arrivals = read_parquet(spark, stored)
    return climate.home_climate(arrivals, raw(spark, root, "country_codes"), clean_temperatures(spark, root))


HOME_CLIMATE_AT_ARRIVAL_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE}, {CLEAN_TEMPERATURES_CTE},
t AS (SELECT {normalize_sql('Country')} AS home, CAST(date_trunc('month', dt) AS DATE) AS climate_month,
             avg(AverageTemperature) AS home_temperature FROM clean_temps GROUP BY 1, 2),
f AS (SELECT row_number() OVER () AS id, cicid, i94res, {sas_date_sql('arrdate')} AS arrival_date FROM clean),
latest AS (SELECT f.id, max(t.climate_month) AS climate_month, any_value(t.home) AS home
           FROM f JOIN country_codes k ON CAST(k.code AS DOUBLE) = f.i94res
           JOIN t ON t.home = {normalize_sql('k.Name')} AND month(t.climate_month) = month(f.arrival_date)
                 AND t.climate_month <= f.arrival_date
           GROUP BY f.id)
SELECT f.cicid, f.arrival_date, f.i94res AS country_code, l.climate_month, t.home_temperature
FROM f LEFT JOIN latest l ON l.id = f.id
LEFT JOIN t ON t.home = l.home AND t.climate_month = l.climate_month
"""


# --------------------------------------------------------- public release


def public_arrival_counts(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per residence country and state for public release; small counts are hidden."""
    return release.public_arrival_counts(clean_arrivals(spark, root))


PUBLIC_ARRIVAL_COUNTS_SQL = f"""
WITH {CLEAN_ARRIVALS_CTE},
states AS (
    SELECT CASE WHEN NOT isnan(i94res) THEN i94res END AS country_code, i94addr AS state_code, count(*) AS n
    FROM clean GROUP BY 1, 2),
totals AS (
    SELECT country_code, sum(n) AS n, coalesce(sum(n) FILTER (WHERE n < 10), 0) AS kept_back FROM states GROUP BY 1),
first_shown AS (
    SELECT DISTINCT ON (country_code) country_code, state_code, true AS first FROM states WHERE n >= 10
    ORDER BY country_code, n, state_code NULLS LAST),
judged AS (
    SELECT s.country_code, s.state_code, false AS is_total, s.n,
           s.n < 10 OR (t.n >= 10 AND t.kept_back BETWEEN 1 AND 9 AND coalesce(f.first, false)) AS hidden
    FROM states s
    JOIN totals t ON t.country_code IS NOT DISTINCT FROM s.country_code
    LEFT JOIN first_shown f ON f.country_code IS NOT DISTINCT FROM s.country_code
        AND f.state_code IS NOT DISTINCT FROM s.state_code
    UNION ALL SELECT country_code, NULL, true, n, n < 10 FROM totals)
SELECT country_code, state_code, is_total, CAST(CASE WHEN NOT hidden THEN n END AS BIGINT) AS arrivals, hidden FROM judged
"""
