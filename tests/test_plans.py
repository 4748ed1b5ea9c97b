"""Physical plans: no Python on executors, broadcast code lists, pruned partitions."""

from __future__ import annotations

import contextlib
import io as _io

from starmart.jobs import io, preparation, reports, warehouse
from starmart.plans import modeling
from starmart.jobs.common import clean_arrivals
from starmart.session import new_work_dir
from starmart.sources.files import sink_parquet_partitioned
from starmart.plans.warehouse import CALENDAR_PARTITIONS


def plan_text(df) -> str:
    buf = _io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_reports_stay_in_the_jvm_and_broadcast_lookups(spark, sf_small):
    for job in (reports.arrivals_climate_report, reports.arrivals_by_origin, preparation.attach_country_names):
        text = plan_text(job(spark, sf_small))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "BroadcastHashJoin" in text


def test_scan_reads_only_needed_columns(spark, sf_small):
    text = plan_text(preparation.attach_country_names(spark, sf_small))
    arrivals_scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "cicid" in line]
    assert arrivals_scan and all("visatype" not in line for line in arrivals_scan)


def test_calendar_month_read_prunes_partitions(spark, sf_small):
    path = f"{new_work_dir(spark, 'test_plans')}/dim_calendar"
    sink_parquet_partitioned(modeling.dim_calendar(clean_arrivals(spark, sf_small)), path, CALENDAR_PARTITIONS)
    text = plan_text(io.read_calendar_month(spark, path, 2016, 7))
    filters = [line for line in text.splitlines() if line.strip().startswith("PartitionFilters")]
    assert filters and "arrival_year" in filters[0] and "arrival_month" in filters[0]


def test_dimensions_read_one_column_for_their_members(spark, sf_small):
    for job, column in ((warehouse.dim_visatypes, "visatype"), (warehouse.dim_calendar, "arrdate"), (warehouse.dim_countries, "i94res")):
        scans = [line for line in plan_text(job(spark, sf_small)).splitlines() if line.startswith("ReadSchema")]
        assert any(line.split("struct<")[1].split(":")[0] == column and "," not in line for line in scans), scans


def test_home_climate_cleans_the_arrivals_once(spark, sf_tiny):
    # The raw arrivals are read while the job stores the cleaned ones; its result starts from those.
    found = reports.home_climate_at_arrival(spark, sf_tiny)
    assert found.inputFiles() and not any("/arrivals.parquet" in name for name in found.inputFiles())
