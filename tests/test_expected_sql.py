"""Each job against its expected-result SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from starmart.jobs import preparation, reports, warehouse
from tests.conftest import assert_same_bag, duck, duck_rows, rows_of

CASES = {
    "arrivals_climate_report": (reports.arrivals_climate_report, reports.ARRIVALS_CLIMATE_REPORT_SQL),
    "arrivals_dashboard": (reports.arrivals_dashboard, reports.ARRIVALS_DASHBOARD_SQL),
    "arrivals_by_period": (reports.arrivals_by_period, reports.ARRIVALS_BY_PERIOD_SQL),
    "arrivals_by_week": (reports.arrivals_by_week, reports.ARRIVALS_BY_WEEK_SQL),
    "arrivals_by_origin": (reports.arrivals_by_origin, reports.ARRIVALS_BY_ORIGIN_SQL),
    "arrivals_by_port_month": (reports.arrivals_by_port_month, reports.ARRIVALS_BY_PORT_MONTH_SQL),
    "stay_length_by_country": (reports.stay_length_by_country, reports.STAY_LENGTH_BY_COUNTRY_SQL),
    "overstay_candidates": (reports.overstay_candidates, reports.OVERSTAY_CANDIDATES_SQL),
    "arrivals_by_visa_weekday": (reports.arrivals_by_visa_weekday, reports.ARRIVALS_BY_VISA_WEEKDAY_SQL),
    "arrivals_by_port_weekday": (reports.arrivals_by_port_weekday, reports.ARRIVALS_BY_PORT_WEEKDAY_SQL),
    "visitors_present_by_day": (reports.visitors_present_by_day, reports.VISITORS_PRESENT_BY_DAY_SQL),
    "age_profile_by_visa_category": (
        reports.age_profile_by_visa_category, reports.AGE_PROFILE_BY_VISA_CATEGORY_SQL),
    "gender_mix_by_origin": (reports.gender_mix_by_origin, reports.GENDER_MIX_BY_ORIGIN_SQL),
    "top_origin_countries_by_month": (
        reports.top_origin_countries_by_month, reports.TOP_ORIGIN_COUNTRIES_BY_MONTH_SQL),
    "airline_share_by_port": (reports.airline_share_by_port, reports.AIRLINE_SHARE_BY_PORT_SQL),
    "warmest_origin_countries": (reports.warmest_origin_countries, reports.WARMEST_ORIGIN_COUNTRIES_SQL),
    "country_monthly_climatology": (
        reports.country_monthly_climatology, reports.COUNTRY_MONTHLY_CLIMATOLOGY_SQL),
    "country_temperature_trend": (reports.country_temperature_trend, reports.COUNTRY_TEMPERATURE_TREND_SQL),
    "city_temperature_anomaly": (reports.city_temperature_anomaly, reports.CITY_TEMPERATURE_ANOMALY_SQL),
    "arrivals_by_port_label": (reports.arrivals_by_port_label, reports.ARRIVALS_BY_PORT_LABEL_SQL),
    "decode_travel_mode": (reports.decode_travel_mode, reports.DECODE_TRAVEL_MODE_SQL),
    "decode_state_address": (reports.decode_state_address, reports.DECODE_STATE_ADDRESS_SQL),
    "home_climate_at_arrival": (reports.home_climate_at_arrival, reports.HOME_CLIMATE_AT_ARRIVAL_SQL),
    "public_arrival_counts": (reports.public_arrival_counts, reports.PUBLIC_ARRIVAL_COUNTS_SQL),
    "country_mean_temperature": (reports.country_mean_temperature, reports.COUNTRY_MEAN_TEMPERATURE_SQL),
    "clean_arrivals": (preparation.clean_arrivals_job, preparation.CLEAN_ARRIVALS_SQL),
    "clean_arrivals_by_id": (preparation.clean_arrivals_by_id, preparation.CLEAN_ARRIVALS_BY_ID_SQL),
    "clean_temperatures": (preparation.clean_temperatures_job, preparation.CLEAN_TEMPERATURES_SQL),
    "clean_demographics": (preparation.clean_demographics_job, preparation.CLEAN_DEMOGRAPHICS_SQL),
    "clean_demographics_all": (preparation.clean_demographics_all, preparation.CLEAN_DEMOGRAPHICS_ALL_SQL),
    "drop_empty_rows": (preparation.drop_empty_rows, preparation.DROP_EMPTY_ROWS_SQL),
    "dedup_rows": (preparation.dedup_rows, preparation.DEDUP_ROWS_SQL),
    "sas_date_conversion": (preparation.sas_date_conversion, preparation.SAS_DATE_CONVERSION_SQL),
    "attach_country_names": (preparation.attach_country_names, preparation.ATTACH_COUNTRY_NAMES_SQL),
    "missing_counts": (preparation.missing_counts, preparation.MISSING_COUNTS_SQL),
    "row_counts": (preparation.row_counts, preparation.ROW_COUNTS_SQL),
    "check_not_empty": (preparation.check_not_empty, preparation.CHECK_NOT_EMPTY_SQL),
    "duplicate_record_report": (preparation.duplicate_record_report, preparation.DUPLICATE_RECORD_REPORT_SQL),
    "late_record_report": (preparation.late_record_report, preparation.LATE_RECORD_REPORT_SQL),
    "dim_calendar": (warehouse.dim_calendar, warehouse.DIM_CALENDAR_SQL),
    "foreign_born_share_by_state": (reports.foreign_born_share_by_state, reports.FOREIGN_BORN_SHARE_BY_STATE_SQL),
    "race_share_by_city": (reports.race_share_by_city, reports.RACE_SHARE_BY_CITY_SQL),
    "arrivals_by_state_population": (
        reports.arrivals_by_state_population, reports.ARRIVALS_BY_STATE_POPULATION_SQL),
    "cast_arrival_codes": (preparation.cast_arrival_codes, preparation.CAST_ARRIVAL_CODES_SQL),
    "limit_rows": (preparation.limit_rows, preparation.LIMIT_ROWS_SQL),
    "missing_profile": (preparation.missing_profile, preparation.MISSING_PROFILE_SQL),
    "orphan_code_report": (preparation.orphan_code_report, preparation.ORPHAN_CODE_REPORT_SQL),
    "country_name_match_report": (
        preparation.country_name_match_report, preparation.COUNTRY_NAME_MATCH_REPORT_SQL),
    "dim_countries": (warehouse.dim_countries, warehouse.DIM_COUNTRIES_SQL),
    "dim_countries_exact": (warehouse.dim_countries_exact, warehouse.DIM_COUNTRIES_EXACT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, name, folder):
    import os

    from tests.conftest import data_dir

    root = os.path.join(data_dir(), folder)
    job, sql = CASES[name]
    df = job(spark, root)
    cols, expected = duck_rows(duck(root), sql)
    assert df.columns == cols
    assert_same_bag(rows_of(df), expected, rel=1e-6, abs_=1e-6)
