"""Declared schemas of the raw inputs and column contracts of the warehouse.

Readers use these instead of schema inference: inference costs a scan and
turns text codes such as ``060`` into numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

D, S, I, L, DT = T.DoubleType(), T.StringType(), T.IntegerType(), T.LongType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The 28 columns of an arrival record, in source order.
ARRIVALS = _struct(
    ("cicid", D), ("i94yr", D), ("i94mon", D), ("i94cit", D), ("i94res", D),
    ("i94port", S), ("arrdate", D), ("i94mode", D), ("i94addr", S), ("depdate", D),
    ("i94bir", D), ("i94visa", D), ("count", D), ("dtadfile", S), ("visapost", S),
    ("occup", S), ("entdepa", S), ("entdepd", S), ("entdepu", S), ("matflag", S),
    ("biryear", D), ("dtaddto", S), ("gender", S), ("insnum", S), ("airline", S),
    ("admnum", D), ("fltno", S), ("visatype", S),
)

CITY_TEMPERATURES = _struct(
    ("dt", DT), ("AverageTemperature", D), ("AverageTemperatureUncertainty", D),
    ("City", S), ("Country", S), ("Latitude", S), ("Longitude", S),
)

CITY_DEMOGRAPHICS = _struct(
    ("City", S), ("State", S), ("MedianAge", D), ("MalePopulation", I),
    ("FemalePopulation", I), ("TotalPopulation", I), ("NumberOfVeterans", I),
    ("ForeignBorn", I), ("AverageHouseholdSize", D), ("StateCode", S), ("Race", S),
    ("Count", I),
)

COUNTRY_CODES = _struct(("code", I), ("Name", S))

CODEBOOK = _struct(("variable", S), ("code", S), ("label", S))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "arrivals": ARRIVALS,
    "city_temperatures": CITY_TEMPERATURES,
    "city_demographics": CITY_DEMOGRAPHICS,
    "country_codes": COUNTRY_CODES,
    "codebook": CODEBOOK,
}

# Header names of the semicolon demographics file, as the source spells them,
# in the order of CITY_DEMOGRAPHICS.
DEMOGRAPHICS_FILE_HEADERS = (
    "City", "State", "Median Age", "Male Population", "Female Population",
    "Total Population", "Number of Veterans", "Foreign-born",
    "Average Household Size", "State Code", "Race", "Count",
)

# Columns of an arrival record that are almost always empty.
ARRIVAL_SPARSE_COLUMNS = ("occup", "entdepu", "insnum")

CLEAN_ARRIVALS = T.StructType(
    [f for f in ARRIVALS.fields if f.name not in ARRIVAL_SPARSE_COLUMNS]
)

FACT_IMMIGRATION = _struct(
    ("cicid", D), ("i94yr", I), ("i94mon", I), ("i94cit", D),
    ("country_residence_code", D), ("i94port", S), ("arrdate", DT), ("i94mode", D),
    ("state_code", S), ("depdate", D), ("i94bir", D), ("i94visa", D), ("count", D),
    ("dtadfile", S), ("visapost", S), ("entdepa", S), ("entdepd", S), ("matflag", S),
    ("biryear", D), ("dtaddto", S), ("gender", S), ("airline", S), ("admnum", D),
    ("fltno", S), ("visa_type_key", L),
)

DIM_VISATYPES = _struct(("visa_type", S), ("visa_type_key", L))

DIM_CALENDAR = _struct(
    ("arrdate", DT), ("arrival_day", I), ("arrival_week", I), ("arrival_month", I),
    ("arrival_year", I), ("arrival_weekday", I), ("id", L),
)

DIM_COUNTRIES = _struct(
    ("country_code", D), ("country_name", S), ("average_temperature", D),
)

DIM_DEMOGRAPHICS = _struct(
    ("city", S), ("state", S), ("median_age", D), ("male_population", I),
    ("female_population", I), ("total_population", I), ("number_of_veterans", I),
    ("foreign_born", I), ("average_household_size", D), ("state_code", S),
    ("race", S), ("count", I), ("id", L),
)

# Written table name -> schema of the five warehouse tables.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "fact_immigration": FACT_IMMIGRATION,
    "dim_visatypes": DIM_VISATYPES,
    "dim_calendar": DIM_CALENDAR,
    "dim_countries": DIM_COUNTRIES,
    "dim_demographics": DIM_DEMOGRAPHICS,
}

# Columns that must never be missing in each warehouse table.
WAREHOUSE_REQUIRED: dict[str, tuple[str, ...]] = {
    "fact_immigration": ("cicid",),
    "dim_visatypes": ("visa_type_key",),
    "dim_calendar": ("id",),
    "dim_demographics": ("id",),
    "dim_countries": ("country_code",),
}

# SQL view name of each written table, as the sample star query uses them.
WAREHOUSE_VIEWS: dict[str, str] = {
    "fact_immigration": "immigration_fact",
    "dim_visatypes": "visa_type_dim",
    "dim_calendar": "calendar_dim",
    "dim_demographics": "usa_demographics_dim",
    "dim_countries": "country_dim",
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
