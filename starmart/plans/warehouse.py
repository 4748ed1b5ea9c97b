"""Build, validate, refresh and query the arrivals warehouse.

Layout under one output root::

    clean_arrivals/                          cleaned records, for reports
    fact_immigration/i94yr=YYYY/i94mon=M/   the fact, partitioned by file month
    dim_visatypes/                           visa-type dimension
    dim_calendar/arrival_year=/arrival_month=/arrival_week=/
    dim_countries/
    dim_demographics/

Plan of a build: one pass over the raw arrivals drops sparse columns, empty
rows and repeats, and stores the cleaned records. The fact is a projection of
that table, and each dimension reads the one column it needs from it. Keys are
functions of the members, so the fact never joins a dimension to obtain them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.missing import is_missing, missing_flags
from starmart.functions.text import normalize_name
from starmart.operators.aggregates import distinct_values
from starmart.operators.joins import join_code_lookup
from starmart.operators.profiling import CleaningAudit
from starmart.operators.quality import quality_report, require_passed
from starmart.operators.rows import drop_empty_rows
from starmart.plans import cleaning, modeling
from starmart.schemas import (
    ARRIVAL_SPARSE_COLUMNS,
    CLEAN_ARRIVALS,
    RAW_SCHEMAS,
    WAREHOUSE_REQUIRED,
    WAREHOUSE_SCHEMAS,
    WAREHOUSE_VIEWS,
    column_names,
)
from starmart.session import new_work_dir
from starmart.sources.catalog import register_views
from starmart.sources.files import (
    open_files_per_task,
    read_parquet,
    sink_csv,
    sink_parquet,
    sink_parquet_partitioned,
    scan_csv,
    table_exists,
)
from starmart.sources.tables import read_table

INPUTS = ("arrivals", "city_temperatures", "city_demographics", "country_codes")
TABLES = tuple(WAREHOUSE_SCHEMAS)
DIMENSIONS = tuple(name for name in TABLES if name.startswith("dim_"))
FACT_PARTITIONS = ("i94yr", "i94mon")
# Months that a task writes side by side; should it meet more, it sorts the rest of its rows by month.
FACT_OPEN_FILES = 32
CALENDAR_PARTITIONS = ("arrival_year", "arrival_month", "arrival_week")
CONTRACTS = {name: column_names(schema) for name, schema in WAREHOUSE_SCHEMAS.items()}


@dataclass
class Source:
    """Location of one raw input, with its own format and reader options."""

    path: str
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)


@dataclass
class Inputs:
    """The four raw inputs of a build; a plain path means Parquet."""

    arrivals: str | Source
    city_temperatures: str | Source
    city_demographics: str | Source
    country_codes: str | Source

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        given = getattr(self, name)
        source = Source(given) if isinstance(given, str) else given
        if source.fmt == "csv":
            return scan_csv(spark, source.path, RAW_SCHEMAS[name], **source.options)
        return read_table(spark, source.path, RAW_SCHEMAS[name], source.fmt, **source.options)


@dataclass
class BuildResult:
    """What a build wrote: the row report, the cleaning audit, the quality verdicts and the key check."""

    root: str
    report: DataFrame
    audit: DataFrame
    quality: DataFrame
    keys: DataFrame


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def observed_members(arrivals: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column over the non-empty raw arrivals, NULL (and NaN) included.

    Repeated rows do not change a set of members, so nothing is de-duplicated.
    Present values need a scan of their column only. Whether a missing value is a
    member depends on the rest of its row; that search stops at the first find.
    """
    present = arrivals.select(column).where(~is_missing(column, arrivals.schema[column].dataType)).distinct()
    full = drop_empty_rows(arrivals.drop(*ARRIVAL_SPARSE_COLUMNS))
    kinds = [F.col(column).isNull()]
    if arrivals.schema[column].dataType.typeName() == "double":
        kinds.append(F.isnan(column))
    for kind in kinds:
        present = present.unionByName(full.where(kind).select(column).limit(1))
    return present


def plan_tables(
    raw: Mapping[str, DataFrame], audit: CleaningAudit | None = None, clean: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The five warehouse tables as lazy plans over the raw inputs, or over stored ``clean`` arrivals."""
    if clean is None:
        clean = cleaning.clean_arrivals(raw["arrivals"], audit)
    temps = cleaning.clean_temperatures(raw["city_temperatures"], audit)
    demo = cleaning.clean_demographics(raw["city_demographics"], audit=audit)
    return {
        "dim_visatypes": modeling.dim_visatypes(clean),
        "dim_calendar": modeling.dim_calendar(clean),
        "dim_countries": modeling.dim_countries(clean, raw["country_codes"], temps),
        "dim_demographics": modeling.dim_demographics(demo),
        "fact_immigration": modeling.fact_immigration(clean),
    }


def write_tables(tables: Mapping[str, DataFrame], root: str) -> None:
    """Write dimensions first, then the fact, each replacing earlier output."""
    for name in ("dim_visatypes", "dim_countries", "dim_demographics"):
        sink_parquet(tables[name], table_location(root, name))
    sink_parquet_partitioned(
        tables["dim_calendar"], table_location(root, "dim_calendar"), CALENDAR_PARTITIONS
    )
    # Each task adds its rows to the months as they come: the largest table is neither shuffled nor sorted for that.
    facts = tables["fact_immigration"]
    with open_files_per_task(facts.sparkSession, FACT_OPEN_FILES):
        (
            facts.write.mode("overwrite")
            .option("maxRecordsPerFile", 5_000_000)
            .partitionBy(*FACT_PARTITIONS)
            .parquet(table_location(root, "fact_immigration"))
        )


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five written tables, columns in contract order with contract types."""
    return {
        name: read_parquet(spark, table_location(root, name), WAREHOUSE_SCHEMAS[name])
        for name in TABLES
    }


def written_as_is(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The written tables with whatever columns their files hold.

    A partitioned table without rows has no files; it counts as empty, with its declared columns.
    """
    tables = {}
    for name in TABLES:
        path = table_location(root, name)
        tables[name] = (
            read_parquet(spark, path)
            if table_exists(spark, path)
            else spark.createDataFrame([], WAREHOUSE_SCHEMAS[name])
        )
    return tables


def quality_of(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Emptiness, null and schema verdicts of the five tables against their contracts."""
    return quality_report(spark, tables, CONTRACTS, WAREHOUSE_REQUIRED)


# Surrogate key column of each dimension.
DIMENSION_KEYS = {
    "dim_visatypes": "visa_type_key",
    "dim_calendar": "id",
    "dim_demographics": "id",
}


def key_uniqueness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per dimension: rows, distinct keys, NULL keys, and whether every row has its own key.

    Hash keys can in principle collide; this check proves they did not.
    """
    parts = [
        tables[name].agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.col(key)).alias("distinct_keys"),
            F.count_if(F.col(key).isNull()).alias("null_keys"),
        ).select(
            F.lit(name).alias("table_name"),
            F.lit(key).alias("key_column"),
            "rows",
            "distinct_keys",
            "null_keys",
            ((F.col("rows") == F.col("distinct_keys")) & (F.col("null_keys") == 0)).alias("passed"),
        )
        for name, key in DIMENSION_KEYS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, missing values and a control total per table and column.

    The total is the number of characters of a text column and the sum of a
    numeric one; dates and surrogate keys have none. Equal totals before and
    after a transfer show that nothing was lost or altered.
    """
    parts = []
    for name, df in tables.items():
        entries = []
        for column, missing in missing_flags(df).items():
            kind = df.schema[column].dataType
            value = F.length(column) if isinstance(kind, T.StringType) else F.col(column)
            summed = isinstance(kind, (T.StringType, T.NumericType)) and column not in DIMENSION_KEYS.values()
            total = F.sum(F.when(~missing, value).cast("double")) if summed else F.lit(None).cast("double")
            entries.append(
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.count(F.lit(1)).alias("row_count"),
                    F.count_if(missing).alias("missing"),
                    total.alias("control_total"),
                )
            )
        parts.append(
            df.agg(F.array(*entries).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns"))
        )
    return reduce(DataFrame.unionByName, parts)


def build_warehouse(
    spark: SparkSession, inputs: Inputs, root: str, gate: bool = False
) -> BuildResult:
    """Read the four raw inputs, clean them, build and write the five tables under ``root``.

    With ``gate`` the quality checks run on the plans first and a failure
    raises before anything is written. The returned report counts the rows
    of the written tables; the quality verdicts are computed on the written
    tables, not on re-derived plans.
    """
    raw = {name: inputs.read(spark, name) for name in INPUTS}
    audit = CleaningAudit()
    if gate:
        require_passed(quality_of(spark, plan_tables(raw)))
    stored = table_location(root, "clean_arrivals")
    sink_parquet(cleaning.clean_arrivals(raw["arrivals"], audit), stored)
    write_tables(plan_tables(raw, audit, read_parquet(spark, stored, CLEAN_ARRIVALS)), root)
    written = written_as_is(spark, root)
    quality = quality_of(spark, written).cache()
    keys = key_uniqueness(written).cache()
    collided = [row.table_name for row in keys.where("not passed").collect()]
    if collided:
        raise ValueError(f"surrogate keys are not unique in {collided}")
    report = quality.where(F.col("check_name") == "not_empty").select(
        "table_name", F.col("observed").alias("row_count")
    )
    return BuildResult(root, report, audit.report(spark), quality, keys)


def star_query(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The sample star query over the five tables registered as SQL views.

    Each fact row repeats once per demographics row of its state (city and
    race rows), or appears once when none matches; the other dimensions are
    unique on their keys. As one fact may become a hundred rows, the facts are
    first dealt out evenly over many tasks, however few files hold them.
    """
    tasks = STAR_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    tables = {**tables, "fact_immigration": tables["fact_immigration"].repartition(tasks)}
    register_views({WAREHOUSE_VIEWS[name]: df for name, df in tables.items()})
    return spark.sql(STAR_QUERY_SQL)


STAR_TASKS_PER_CORE = 16

# Demographics come last, so that the other dimensions are looked up once per fact and not once per repeated row.
STAR_QUERY_SQL = """
SELECT
    f.cicid AS unique_record_id,
    f.gender,
    f.biryear AS birth_year,
    f.dtaddto AS date_admitted_to_us,
    f.country_residence_code,
    f.arrdate AS arrival_date,
    f.state_code,
    f.visa_type_key
FROM immigration_fact f
LEFT JOIN visa_type_dim v ON f.visa_type_key = v.visa_type_key
LEFT JOIN calendar_dim c ON f.arrdate = c.arrdate
LEFT JOIN country_dim k ON f.country_residence_code = k.country_code
LEFT JOIN usa_demographics_dim d ON f.state_code = d.state_code
"""


def export_csv(tables: Mapping[str, DataFrame], root: str) -> None:
    """Write each table as CSV with a header row, NULL as an empty field.

    The files are compressed (``.csv.gz``), as text takes several times the room of the
    stored tables. Readers of CSV unpack them on their own.
    """
    for name, df in tables.items():
        sink_csv(df, table_location(root, name), compression="gzip")


def reload_csv(spark: SparkSession, root: str, names: Iterable[str] = TABLES) -> dict[str, DataFrame]:
    """Read CSV exports back with the declared types of the written tables.

    Records may span lines (quoted text holding newlines); each exported file
    is then read by one task, and the export has one file per writing task.
    """
    return {
        name: scan_csv(spark, table_location(root, name), WAREHOUSE_SCHEMAS[name], multiLine="true")
        for name in names
    }


def verify_reload(written: Mapping[str, DataFrame], reloaded: Mapping[str, DataFrame]) -> None:
    """Raise unless every reloaded table has as many rows, and values per column, as was written.

    Counting the values of a column makes the reader parse it, and its fail-fast
    mode turns any unparsable field into an error. All counts run as one job.
    """
    parts = [
        df.agg(F.array(F.count(F.lit(1)), *[F.count(c) for c in df.columns]).alias("counts")).select(
            F.lit(name).alias("table_name"), F.lit(side).alias("side"), "counts"
        )
        for side, tables in (("written", written), ("reloaded", reloaded))
        for name, df in tables.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts: dict[str, dict[str, list[int]]] = {}
    for r in union.collect():
        counts.setdefault(r["table_name"], {})[r["side"]] = r["counts"]
    bad = {t: c for t, c in counts.items() if c.get("written") != c.get("reloaded")}
    if bad:
        raise ValueError(f"reloaded CSV tables differ in rows or values: {bad}")


# ---------------------------------------------------------------- refresh


def _read_or_empty(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The table at ``path`` in its declared schema, or an empty one if none exists yet."""
    if table_exists(spark, path):
        return read_parquet(spark, path, WAREHOUSE_SCHEMAS[name])
    return spark.createDataFrame([], WAREHOUSE_SCHEMAS[name])


def new_members(candidates: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Members of ``candidates`` whose ``key`` is not yet in ``existing`` (NULL-safe)."""
    return candidates.join(
        existing.select(key), candidates[key].eqNullSafe(existing[key]), "left_anti"
    )


def new_countries(
    members: DataFrame, existing: DataFrame, country_codes: DataFrame, raw_temps: DataFrame
) -> DataFrame:
    """Country members not yet in the dimension, labelled with name and mean temperature.

    Only the temperature readings whose normalized country matches one of the
    new members' names are cleaned and averaged (a semi-join on the name,
    which keeps every de-duplication group whole), so a monthly refresh does
    not re-clean the whole temperature history.
    """
    codes = distinct_values(members, "i94res").withColumnRenamed("i94res", "country_code")
    fresh = new_members(codes, existing, "country_code")
    named = join_code_lookup(
        fresh, country_codes, "country_code", "code", "Name", "country_name"
    )
    names = named.select(normalize_name("country_name").alias("__name")).where(
        F.col("__name").isNotNull()
    ).distinct()
    temps = raw_temps.join(
        names, normalize_name("Country") == F.col("__name"), "left_semi"
    )
    out = modeling.label_countries(fresh, country_codes, cleaning.clean_temperatures(temps))
    return out.select("country_code", "country_name", "average_temperature")


def load_month(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    year: int,
    month: int,
    root: str,
) -> None:
    """Load one file month of raw arrivals into the warehouse at ``root``.

    Dimensions first: new visa types, dates and residence codes are appended
    with their stable keys; existing members are never rewritten. Then the
    month's own folder of the fact is replaced, so a rerun or a restart after a
    stop leaves exactly one copy of the month, and none of a month that has
    become empty. Exact repeats always share their file month, so de-duplicating
    within the month de-duplicates globally. The raw arrivals are read once.
    """
    arrivals = raw["arrivals"].where((F.col("i94yr") == year) & (F.col("i94mon") == month))
    stored = f"{new_work_dir(spark, 'month')}/clean_arrivals"
    sink_parquet(cleaning.clean_arrivals(arrivals), stored)
    members = read_parquet(spark, stored, CLEAN_ARRIVALS)

    path = table_location(root, "dim_visatypes")
    existing = _read_or_empty(spark, path, "dim_visatypes")
    new = new_members(modeling.dim_visatypes(members), existing, "visa_type")
    new.coalesce(1).write.mode("append").parquet(path)

    path = table_location(root, "dim_calendar")
    existing = _read_or_empty(spark, path, "dim_calendar")
    new = new_members(modeling.dim_calendar(members), existing, "arrdate")
    new.coalesce(1).write.mode("append").partitionBy(*CALENDAR_PARTITIONS).parquet(path)

    path = table_location(root, "dim_countries")
    existing = _read_or_empty(spark, path, "dim_countries")
    new = new_countries(members, existing, raw["country_codes"], raw["city_temperatures"])
    new.coalesce(1).write.mode("append").parquet(path)

    fact = modeling.fact_immigration(members).drop(*FACT_PARTITIONS)
    sink_parquet(fact, f"{table_location(root, 'fact_immigration')}/i94yr={year}/i94mon={month}")


def ensure_demographics(spark: SparkSession, raw: Mapping[str, DataFrame], root: str) -> None:
    """Write the demographics dimension if the warehouse has none yet."""
    path = table_location(root, "dim_demographics")
    if _read_or_empty(spark, path, "dim_demographics").limit(1).count() == 0:
        demo = modeling.dim_demographics(cleaning.clean_demographics(raw["city_demographics"]))
        sink_parquet(demo, path)


def month_summary(spark: SparkSession, root: str, months: Iterable[tuple[int, int]]) -> DataFrame:
    """Per loaded month: fact rows, distinct visa-type keys and distinct arrival dates."""
    wanted = sorted(set(months))
    fact = read_parquet(spark, table_location(root, "fact_immigration"), WAREHOUSE_SCHEMAS["fact_immigration"])
    cond = F.lit(False)
    for y, m in wanted:
        cond = cond | ((F.col("i94yr") == y) & (F.col("i94mon") == m))
    return (
        fact.where(cond)
        .groupBy("i94yr", "i94mon")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.count_distinct("visa_type_key").alias("visa_types"),
            F.count_distinct("arrdate").alias("dates"),
        )
    )
