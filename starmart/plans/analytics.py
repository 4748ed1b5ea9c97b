"""Arrival reports: how many people arrive, when, where from, where to, for how long.

Every report aggregates the arrivals first (partial aggregation on each
task, so a hot port or country never concentrates raw rows in one task)
and only then joins the small results to code lists or dimensions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.casting import truncate_to
from starmart.functions.dates import iso_week, parse_mmddyyyy, sas_date, week_start
from starmart.operators.aggregates import group_count, top_k, top_k_per_group
from starmart.operators.joins import decode_codes, join_code_lookup
from starmart.plans.modeling import label_countries

# log2 of the register count of the HLL sketches behind approximate distinct
# counts: 2^14 registers give about 0.8% relative standard error, and small
# groups stay in the sketch's exact list mode.
DISTINCT_LG_K = 14
# Accuracy of percentile_approx: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def _count(name: str = "arrivals") -> Column:
    return F.count(F.lit(1)).alias(name)


def stay_days(df: DataFrame) -> Column:
    """Departure minus arrival date in days; NULL unless both dates convert."""
    return F.datediff(sas_date("depdate"), sas_date("arrdate"))


def arrivals_by_period(fact: DataFrame) -> DataFrame:
    """Arrivals per calendar (year, month) of the arrival date; NULL dates form one row."""
    d = F.col("arrdate")
    return fact.groupBy(F.year(d).alias("arrival_year"), F.month(d).alias("arrival_month")).agg(
        _count()
    )


def arrivals_by_week(fact: DataFrame) -> DataFrame:
    """Arrivals per ISO week, identified by its Monday; NULL dates form one row."""
    ws = week_start(F.col("arrdate"))
    weekly = fact.groupBy(ws.alias("week_start")).agg(_count())
    return weekly.select("week_start", iso_week(F.col("week_start")).alias("iso_week"), "arrivals")


def arrivals_by_origin(clean: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Travellers per residence code (NULL once) with the code's label."""
    counts = clean.groupBy(F.col("i94res").alias("country_code")).agg(_count())
    named = join_code_lookup(counts, country_codes, "country_code", "code", "Name", "country_name")
    return named.select("country_code", "country_name", "arrivals")


def arrivals_dashboard(clean: DataFrame, country_codes: DataFrame, clean_temps: DataFrame) -> DataFrame:
    """Arrivals and climate of origin by month, residence country and visa type, with every subtotal.

    The flags ``by_month``, ``by_country`` and ``by_visa`` tell a subtotal's empty
    columns from a missing value. The arrivals are counted once; subtotals and
    country names are worked out from those counts.
    """
    day = sas_date("arrdate")
    counts = clean.groupBy(
        F.year(day).alias("arrival_year"),
        F.month(day).alias("arrival_month"),
        F.when(~F.isnan("i94res"), F.col("i94res")).alias("country_code"),
        F.col("visatype").alias("visa_type"),
    ).agg(_count("n"))
    codes = counts.select("country_code").distinct()
    countries = label_countries(codes, country_codes, clean_temps).select(
        F.col("country_code").alias("code"), "country_name", "average_temperature"
    )
    known = F.col("average_temperature").isNotNull()
    totals = (
        counts.join(countries, F.col("country_code").eqNullSafe(F.col("code")), "left")
        .withColumn("month", F.struct("arrival_year", "arrival_month"))
        .withColumn("country", F.struct("country_code", "country_name"))
        .cube("month", "country", "visa_type")
        .agg(
            (F.grouping("month") == 0).alias("by_month"),
            (F.grouping("country") == 0).alias("by_country"),
            (F.grouping("visa_type") == 0).alias("by_visa"),
            F.sum("n").alias("arrivals"),
            (F.sum(F.col("average_temperature") * F.col("n")) / F.sum(F.when(known, F.col("n")))).alias(
                "origin_temperature"
            ),
        )
    )
    return totals.select(
        "by_month", "by_country", "by_visa", "month.*", "country.*", "visa_type", "arrivals", "origin_temperature"
    )


def arrivals_climate_report(
    clean: DataFrame, country_codes: DataFrame, clean_temps: DataFrame
) -> DataFrame:
    """Travellers per residence code with its label and mean historical temperature.

    The arrivals are counted per code first; the few hundred resulting rows
    are then labelled exactly as the country dimension labels its members.
    """
    counts = clean.groupBy(F.col("i94res").alias("country_code")).agg(_count())
    out = label_countries(counts, country_codes, clean_temps)
    return out.select("country_code", "country_name", "average_temperature", "arrivals")


def warmest_origin_countries(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` warmest residence countries of the climate report, ranked."""
    known = report.where(F.col("average_temperature").isNotNull())
    ranked = top_k(known, [F.col("average_temperature").desc(), F.col("country_code").asc()], k)
    return ranked.select("rank", "country_code", "country_name", "average_temperature", "arrivals")


def arrivals_by_port_month(clean: DataFrame) -> DataFrame:
    """Arrivals per (exact port text, file month); rows without a file month are left out."""
    dated = clean.where(F.col("i94mon").isNotNull())
    return dated.groupBy(
        F.col("i94port"), truncate_to("i94mon", "int").alias("i94mon")
    ).agg(_count())


def arrivals_by_state_population(
    clean: DataFrame, codebook: DataFrame, dim_demo: DataFrame
) -> DataFrame:
    """Arrivals per listed US state against the state's city population.

    Population counts each (city, state) once, taking the largest
    ``total_population`` among its race rows, so the many-to-many city and
    race rows never multiply arrivals.
    """
    states = (
        codebook.where((F.col("variable") == "i94addr") & (F.col("code") != "99"))
        .select(F.col("code").alias("state_code"))
        .distinct()
    )
    arrivals = clean.groupBy(F.col("i94addr").alias("state_code")).agg(_count())
    cities = dim_demo.groupBy("city", "state", "state_code").agg(
        F.max("total_population").alias("city_population")
    )
    population = cities.groupBy("state_code").agg(
        F.sum("city_population").cast("bigint").alias("population")
    )
    out = states.join(arrivals, "state_code", "left").join(population, "state_code", "left")
    arr = F.coalesce(F.col("arrivals"), F.lit(0)).cast("bigint")
    return out.select(
        "state_code",
        arr.alias("arrivals"),
        "population",
        F.when(F.col("population") > 0, arr * 100000.0 / F.col("population")).alias(
            "arrivals_per_100k"
        ),
    )


def stay_length_by_country(clean: DataFrame) -> DataFrame:
    """Per residence code: valid stays (>= 0 days), their mean and maximum, and invalid stays."""
    stay = stay_days(clean)
    valid = F.when(stay >= 0, stay)
    return (
        clean.where(F.col("i94res").isNotNull())
        .groupBy(F.col("i94res").alias("country_code"))
        .agg(
            F.count_if(stay >= 0).alias("stays"),
            F.avg(valid).alias("avg_stay_days"),
            F.max(valid).cast("int").alias("max_stay_days"),
            F.count_if(stay < 0).alias("invalid_stays"),
        )
    )


def overstay_candidates(clean: DataFrame, as_of: _dt.date = _dt.date(2017, 6, 30)) -> DataFrame:
    """Records that left after their admitted-until date, or had not left by ``as_of``
    although it had passed. Records without a valid MMDDYYYY admitted-until date
    (e.g. 'D/S', duration of status) are left out."""
    until = parse_mmddyyyy("dtaddto")
    departure = sas_date("depdate")
    rows = clean.select(
        "cicid", "admnum", until.alias("admitted_until"), departure.alias("departure_date")
    )
    over = F.coalesce(F.col("departure_date"), F.lit(as_of)) > F.col("admitted_until")
    return rows.where(over).select(
        "cicid",
        "admnum",
        "admitted_until",
        "departure_date",
        F.datediff(F.coalesce(F.col("departure_date"), F.lit(as_of)), F.col("admitted_until")).alias(
            "overstay_days"
        ),
    )


def arrivals_by_visa_weekday(clean: DataFrame) -> DataFrame:
    """Arrivals per (exact visa type, weekday of arrival: 1 Sunday to 7 Saturday)."""
    return clean.groupBy(
        F.col("visatype").alias("visa_type"),
        F.dayofweek(sas_date("arrdate")).alias("arrival_weekday"),
    ).agg(_count())


def age_profile_by_visa_category(clean: DataFrame) -> DataFrame:
    """Per visa category: travellers, valid ages (0-120) with mean, min and max, invalid ages."""
    age = F.col("i94bir")
    valid = age.between(0, 120)
    valid_age = F.when(valid, age)
    return clean.groupBy(truncate_to("i94visa", "int").alias("i94visa")).agg(
        _count("travellers"),
        F.count_if(valid).alias("valid_ages"),
        F.avg(valid_age).alias("avg_age"),
        F.min(valid_age).alias("min_age"),
        F.max(valid_age).alias("max_age"),
        F.count_if(~F.coalesce(valid, F.lit(False))).alias("invalid_ages"),
    )


def gender_mix_by_origin(clean: DataFrame) -> DataFrame:
    """Per residence code: arrivals with gender exactly 'M', 'F', any other text, or none."""
    g = F.col("gender")
    return clean.groupBy(F.col("i94res").alias("country_code")).agg(
        F.count_if(g == "M").alias("male"),
        F.count_if(g == "F").alias("female"),
        F.count_if(g.isNotNull() & (g != "M") & (g != "F")).alias("other"),
        F.count_if(g.isNull()).alias("unknown"),
    )


def top_origin_countries_by_month(
    clean: DataFrame, country_codes: DataFrame, k: int = 5
) -> DataFrame:
    """The ``k`` residence countries sending most travellers in each file month.

    Counted per (month, country) first; the ranking window then sees one
    row per pair, and only ``k`` rows per month reach the label lookup.
    """
    counts = (
        clean.where(F.col("i94mon").isNotNull() & F.col("i94res").isNotNull())
        .groupBy(truncate_to("i94mon", "int").alias("i94mon"), F.col("i94res").alias("country_code"))
        .agg(_count())
    )
    ranked = top_k_per_group(
        counts, ["i94mon"], [F.col("arrivals").desc(), F.col("country_code").asc()], k
    )
    named = join_code_lookup(ranked, country_codes, "country_code", "code", "Name", "country_name")
    return named.select("i94mon", "rank", "country_code", "country_name", "arrivals")


def airline_share_by_port(clean: DataFrame) -> DataFrame:
    """Each airline's share of the arrivals at each port (exact text)."""
    counts = (
        clean.where(F.col("i94port").isNotNull() & F.col("airline").isNotNull())
        .groupBy("i94port", "airline")
        .agg(_count())
    )
    port_total = F.sum("arrivals").over(Window.partitionBy("i94port"))
    return counts.withColumn("share", F.col("arrivals") / port_total)


def codebook_entries(codebook: DataFrame, variable: str) -> DataFrame:
    """(code, label) of one code list, trailing padding of labels removed."""
    return (
        codebook.where(F.col("variable") == variable)
        .select("code", F.rtrim("label").alias("label"))
        .distinct()
    )


def arrivals_by_port_label(clean: DataFrame, codebook: DataFrame) -> DataFrame:
    """Arrivals per port label; unlisted ports under 'Other', a NULL port under NULL."""
    ports = clean.groupBy("i94port").agg(_count())
    labelled = decode_codes(
        ports, F.col("i94port"), codebook_entries(codebook, "i94port"), "port_label", "Other"
    )
    return labelled.groupBy("port_label").agg(F.sum("arrivals").cast("bigint").alias("arrivals"))


def whole_number_text(c: Column) -> Column:
    """'1' for 1.0; NULL for NULL, NaN, infinities and fractional values."""
    return F.when(
        ~F.isnan(c) & (c == F.floor(c)) & c.between(-9.2e18, 9.2e18), c.cast("bigint").cast("string")
    )


def decode_travel_mode(clean: DataFrame, codebook: DataFrame) -> DataFrame:
    """Arrivals per travel-mode label. Unlisted modes go to 'Other'; NULL or NaN stay NULL,
    distinct from code 9 ('Not reported')."""
    modes = clean.groupBy("i94mode").agg(_count())
    m = F.col("i94mode")
    known = codebook_entries(codebook, "i94mode")
    joined = modes.join(known, whole_number_text(m) == F.col("code"), "left")
    label = F.when(m.isNotNull() & ~F.isnan(m), F.coalesce(F.col("label"), F.lit("Other")))
    return joined.groupBy(label.alias("mode_label")).agg(
        F.sum("arrivals").cast("bigint").alias("arrivals")
    )


def decode_state_address(clean: DataFrame, codebook: DataFrame) -> DataFrame:
    """Arrivals per state label; unlisted codes take the label of catch-all code '99'."""
    states = clean.groupBy("i94addr").agg(_count())
    entries = codebook_entries(codebook, "i94addr")
    # The catch-all label as a scalar subquery over the one-row code list entry.
    other = entries.where(F.col("code") == "99").agg(F.max("label")).scalar()
    labelled = decode_codes(states, F.col("i94addr"), entries, "state_label", other)
    return labelled.groupBy("state_label").agg(F.sum("arrivals").cast("bigint").alias("arrivals"))


def approx_distinct_travellers_by_origin(clean: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct admission numbers per residence code, with exact row counts.

    Each task builds one HLL sketch per country (``hll_sketch_agg``); only the
    sketches, at most 2^lg_k / 2 bytes each and far less for small groups,
    are shuffled and merged, never the admission numbers themselves.
    """
    adm = F.col("admnum")
    # Text form of the double keeps distinct values distinct.
    value = F.when(~F.isnan(adm), adm.cast("string"))
    return (
        clean.where(F.col("i94res").isNotNull())
        .groupBy(F.col("i94res").alias("country_code"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double").alias(
                "approx_travellers"
            ),
            _count("rows"),
        )
    )


def approx_stay_quantiles_by_visa(clean: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of valid stays per exact visa type."""
    stay = stay_days(clean)
    stays = clean.select(F.col("visatype").alias("visa_type"), stay.alias("stay")).where(
        F.col("stay") >= 0
    )
    q = F.percentile_approx("stay", [0.5, 0.9], accuracy)
    agg = stays.groupBy("visa_type").agg(_count("stays"), q.alias("__q"))
    return agg.select(
        "visa_type",
        "stays",
        F.col("__q")[0].cast("double").alias("p50_days"),
        F.col("__q")[1].cast("double").alias("p90_days"),
    )


def approx_top_ports(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Ports carrying at least ``share`` of all arrivals, with their counts.

    Port counts come from one partially aggregated pass. The total is a window sum
    over those counts (NULL port included), one row per listed port.
    """
    ports = clean.groupBy("i94port").agg(_count())
    ports = ports.withColumn("total", F.sum("arrivals").over(Window.partitionBy()))
    return ports.where(
        F.col("i94port").isNotNull() & (F.col("arrivals") >= F.col("total") * F.lit(share))
    ).select("i94port", F.col("arrivals").cast("double").alias("approx_arrivals"))


def arrivals_by_port_weekday(clean: DataFrame) -> DataFrame:
    """Arrivals per port (exact text, NULL its own group) and weekday of arrival, 1 for Sunday."""
    weekday = F.dayofweek(sas_date("arrdate")).alias("arrival_weekday")
    return clean.groupBy("i94port", weekday).agg(F.count(F.lit(1)).alias("arrivals"))


def visitors_present_by_day(clean: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Visitors in each state on each day from ``first`` to ``last``, with and without a known departure.

    A stay counts from the day of arrival to the day before departure. Arrivals
    and departures are counted per state and day first, so the running sums see
    one row per state and day however many people come.
    """
    stays = clean.select(
        F.col("i94addr").alias("state_code"), sas_date("arrdate").alias("arrival"), sas_date("depdate").alias("departure")
    )
    known = F.col("departure").isNotNull()
    counted = stays.where("arrival is not null and (departure is null or departure > arrival)")
    events = F.array(
        F.struct(F.col("arrival").alias("day"), known.cast("int").alias("known"), (~known).cast("int").alias("open")),
        F.struct(F.col("departure").alias("day"), F.lit(-1).alias("known"), F.lit(0).alias("open")),
    )
    changes = (
        counted.select("state_code", F.inline(events))
        .where(F.col("day") <= F.lit(last))
        .groupBy("state_code", F.greatest("day", F.lit(first)).alias("day"))
        .agg(F.sum("known").alias("known"), F.sum("open").alias("open"))
    )
    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    grid = stays.select("state_code").distinct().select("state_code", days, F.lit(0).alias("known"), F.lit(0).alias("open"))
    per_day = grid.unionByName(changes).groupBy("state_code", "day").agg(F.sum("known").alias("known"), F.sum("open").alias("open"))
    upto = Window.partitionBy("state_code").orderBy("day")
    return per_day.select(
        "state_code", "day", F.sum("known").over(upto).alias("present"), F.sum("open").over(upto).alias("no_departure")
    )
