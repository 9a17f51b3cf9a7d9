"""Runnable jobs: each takes a Spark session and the folder holding the input
tables, and returns the job's result as a DataFrame.

Report jobs that need a year use the default report year (the smallest year
present, the year a report opens on) and every sector; the underlying plan
functions take both as parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensio.operators.staging import new_folder, stage
from tensio.plans import (allocation, areas, basins, etl, faults, flows, forecast, maps, measures, name_search, reports,
                          season, tiers)
from tensio.plans.rollups import FactCube
from tensio.session import configure
from tensio.sources.geojson import boundary_features as _boundary_features
from tensio.sources.sinks import write_table
from tensio.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    configure(spark)
    return Tables(spark, root)


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).allocation_facts


STUDENT_CAPACITY = ("students", "capacity")
RESIDENCE_CAPACITY = ("residence_students", "capacity")


def _cube(spark: SparkSession, root: str, rollups=STUDENT_CAPACITY) -> FactCube:
    """A checkpointed cube of the fact table, for jobs that combine several measures."""
    return FactCube(_facts(spark, root), materialize=True, rollups=rollups)


def _year(facts: DataFrame) -> int:
    y = measures.default_year(facts)
    if y is None:
        raise ValueError("the fact table has no year")
    return y


def _recoded(t: Tables) -> DataFrame:
    return etl.recoded_requests(t.request_rows, t.site_closures, t.sector_rules)


def _wishes(t: Tables) -> DataFrame:
    return etl.repair_requests(t.request_rows, t.site_closures)


# ------------------------------------------------------------------ ETL jobs

def housing_fact_build(spark, root, out: str | None = None):
    """Build the enriched wish table from the raw exports and return it; the enriched stock table is written.

    The stock goes to ``<out>/stock`` and the wishes to ``<out>/wishes``. Without
    ``out`` only the stock is written, to a new folder under the session's
    checkpoint directory.
    """
    t = _t(spark, root)
    requests, _ = stage(_recoded(t), "requests")
    _written(etl.build_stock(t, recoded=requests), "stock", out and f"{out}/stock")
    wishes = etl.build_facts(t, recoded=requests)
    return wishes if out is None else _written(wishes, "wishes", f"{out}/wishes")


def wishes_fill_down(spark, root):
    """Repaired request rows (residence filled down, unusable rows dropped)."""
    return _wishes(_t(spark, root))


def wishes_repair_counts(spark, root):
    """Rows kept and dropped by the request repair, per reason."""
    t = _t(spark, root)
    return etl.repair_counts(t.request_rows, t.site_closures)


def sector_recode(spark, root):
    """Current sector of each repaired request row."""
    t = _t(spark, root)
    return etl.recode_sectors(_wishes(t), t.sector_rules).select("row_no", "residence", "sector")


def round_label_recode(spark, root):
    """Normalised round label and round number of each raw request row."""
    t = _t(spark, root)
    return etl.recode_rounds(t.request_rows).select("row_no", "round_label", "round_no")


def residence_name_standardise(spark, root):
    """Canonical name of every raw residence name of the capacity and stock sheets."""
    t = _t(spark, root)
    return etl.residence_names(t.capacity_rows, t.stock_rows, t.site_aliases)


def alias_suggestions(spark, root):
    """The likely residence behind each sheet name that the name dictionary lacks."""
    t = _t(spark, root)
    return name_search.suggest(t.capacity_rows, t.stock_rows, t.site_aliases)


def places_lost_by_year(spark, root):
    """Places of each capacity sheet that reach the requests, and why the others do not."""
    t = _t(spark, root)
    return etl.places_lost_by_year(etl.sheet_sums(t.capacity_rows, t.site_aliases),
                                   etl.recode_rounds(_wishes(t)), t.site_closures)


def capacity_sheet_totals(spark, root):
    """Per sheet and raw residence name, the sums of the numeric columns."""
    t = _t(spark, root)
    return etl.capacity_sheet_totals(t.capacity_rows, t.site_aliases, t.site_closures)


def _written(df, label: str, out: str | None, partition_by=()):
    """Write ``df`` to ``out``, or to a staged folder without it, and read it back."""
    if out is None:
        found, _ = stage(df, label, partition_by)
    else:
        write_table(df, out, partition_by)
        found = df.sparkSession.read.schema(df.schema).parquet(out)
    return found.select(*df.columns)


def name_reconciliation(spark, root, out: str | None = None):
    """Residence names only in a sheet or only in the requests, written with a folder per sheet year."""
    t = _t(spark, root)
    sheets = etl.capacity_sheet_totals(t.capacity_rows, t.site_aliases, t.site_closures)
    return _written(etl.name_reconciliation(sheets, _wishes(t)), "name-report", out, ["sheet_year"])


def stock_by_residence_year(spark, root):
    """Cleaned housing stock per raw residence name and year."""
    t = _t(spark, root)
    return etl.stock_by_residence_year(t.stock_rows, t.site_aliases)


def residence_sector_dim(spark, root):
    """Distinct residence-sector pairs of the recoded requests."""
    t = _t(spark, root)
    return etl.residence_sector_dim(etl.recode_sectors(_wishes(t), t.sector_rules))


def duplicate_key_check(spark, root):
    """Residences mapped to more than one sector."""
    t = _t(spark, root)
    return etl.duplicate_key_check(
        etl.residence_sector_dim(etl.recode_sectors(_wishes(t), t.sector_rules)))


def renewal_summary(spark, root):
    """Renewal requests, confirmations and acceptance percent per residence, year, sector."""
    t = _t(spark, root)
    dim = etl.residence_sector_dim(etl.recode_sectors(_wishes(t), t.sector_rules))
    return etl.renewal_summary(t.renewal_rows, dim)


def renewals_by_year(spark, root):
    """Renewal counts per year."""
    return etl.renewals_by_year(renewal_summary(spark, root))


def sector_geocode(spark, root):
    """Sector centroid of each recoded request row."""
    t = _t(spark, root)
    rows = etl.recode_sectors(_wishes(t), t.sector_rules)
    return etl.geocode_sectors(rows, t.sector_ref).select("row_no", "sector", "lat", "lon")


def stock_attach(spark, root):
    """Repaired request rows with the yearly housing stock of their residence."""
    t = _t(spark, root)
    stock = etl.stock_by_residence_year(t.stock_rows, t.site_aliases)
    return etl.attach_stock(_wishes(t), stock).select("row_no", "residence", "year",
                                                       "housing_units")


def renewals_attach(spark, root):
    """Repaired request rows with their residence-year renewal counts."""
    t = _t(spark, root)
    w = _wishes(t)
    dim = etl.residence_sector_dim(etl.recode_sectors(w, t.sector_rules))
    out = etl.attach_renewals(w, etl.renewal_summary(t.renewal_rows, dim))
    return out.select("row_no", "renewal_requests", "renewals_confirmed", "acceptance_pct")


def capacity_attach(spark, root):
    """Recoded request rows with places per round, complementary and total places."""
    t = _t(spark, root)
    sheets = etl.capacity_sheet_totals(t.capacity_rows, t.site_aliases, t.site_closures)
    out = etl.attach_capacity(_recoded(t), sheets, t.capacity_rows)
    return out.select("row_no", "year", "residence", "round_label", *etl.PLACE_COLUMNS)


def capacity_total_per_residence(spark, root):
    """Total places per residence-year of the four-round sheets."""
    t = _t(spark, root)
    sheets = etl.capacity_sheet_totals(t.capacity_rows, t.site_aliases, t.site_closures)
    return etl.capacity_total_per_residence(_recoded(t), sheets)


def capacity_single_round_2021(spark, root):
    """Places of the single-round sheet per raw residence name."""
    t = _t(spark, root)
    sheets = etl.capacity_sheet_totals(t.capacity_rows, t.site_aliases, t.site_closures)
    return etl.capacity_single_round(sheets)


def years_without_sheet(spark, root):
    """Request rows of years without a capacity sheet, with zero places."""
    t = _t(spark, root)
    out = etl.years_without_sheet(_wishes(t), t.capacity_rows)
    return out.select("row_no", "year", *etl.PLACE_COLUMNS)


def capacity_only_rows(spark, root):
    """Stock residence-years without requests, shaped as capacity-only fact rows."""
    t = _t(spark, root)
    w = _wishes(t)
    dim = etl.residence_sector_dim(etl.recode_sectors(w, t.sector_rules))
    stock = etl.stock_by_residence_year(t.stock_rows, t.site_aliases)
    return etl.capacity_only_rows(stock, w, dim)


def stock_with_sector(spark, root, out: str | None = None):
    """Write the enriched stock table (cleaned stock with the residence's sector) and read it back."""
    return _written(etl.build_stock(_t(spark, root)), "stock", out)


def boundary_features(spark, root):
    """One row per feature of the boundary files."""
    return _boundary_features(_t(spark, root).boundary_files)


# ------------------------------------------------------------------ measures

def available_years(spark, root):
    """Years of the fact table, the default one marked."""
    return measures.available_years(_facts(spark, root))


def demand_by_sector(spark, root):
    """Distinct students per year and sector, with the sector's share of the year."""
    return measures.demand_by_sector(_facts(spark, root))


def eligible_demand_by_sector(spark, root):
    """Distinct eligible students per year and sector."""
    return measures.eligible_demand_by_sector(_facts(spark, root))


def last_round_demand_by_sector(spark, root):
    """Distinct students of the last round held, per year and sector."""
    return measures.last_round_demand_by_sector(_facts(spark, root))


def last_round_eligible_demand_by_sector(spark, root):
    """Distinct eligible students of the last eligible round, per year and sector."""
    return measures.last_round_eligible_demand_by_sector(_facts(spark, root))


def housing_total_by_sector(spark, root):
    """Housing stock per year and sector."""
    return measures.housing_total_by_sector(_facts(spark, root))


def places_offered_by_sector(spark, root):
    """Places offered per year and sector."""
    return measures.places_offered_by_sector(_facts(spark, root))


def compl_places_by_sector_value(spark, root):
    """Complementary places per year and sector (distinct values)."""
    return measures.compl_places_by_sector_value(_facts(spark, root))


def sector_centroids(spark, root):
    """Mean coordinates per year and sector."""
    return measures.sector_centroids(_facts(spark, root))


def renewal_rate_by_sector(spark, root):
    """Confirmed renewals per year and sector and their percent of the stock."""
    return measures.renewal_rate_by_sector(_facts(spark, root))


def gross_tension_by_sector(spark, root):
    """Gross pressure per year and sector."""
    return measures.gross_tension_by_sector(_cube(spark, root))


def adjusted_tension_by_sector(spark, root):
    """Adjusted pressure per year and sector."""
    return measures.adjusted_tension_by_sector(_cube(spark, root))


def demand_concentration(spark, root):
    """Sector share of demand relative to the mean share."""
    return measures.demand_concentration(_facts(spark, root))


def unreserved_share_by_sector(spark, root):
    """Percent of offered places left for the complementary phase."""
    return measures.unreserved_share_by_sector(_facts(spark, root))


def tension_bands_by_sector(spark, root):
    """Both pressures per year and sector with band and marker size."""
    return maps.tension_bands_by_sector(_cube(spark, root))


def dual_metric_points(spark, root):
    """Two offset map points per year and sector."""
    return maps.dual_metric_points(_cube(spark, root))


def demand_by_year(spark, root):
    """Distinct (sector, student) pairs per year."""
    return measures.demand_by_year(_facts(spark, root))


def last_round_eligible_demand_by_year(spark, root):
    """Eligible students in their own last round, once per sector, per year."""
    return measures.last_round_eligible_demand_by_year(_facts(spark, root))


def places_offered_first_by_year(spark, root):
    """Places offered per year, first fact row per residence and sector."""
    return measures.places_offered_first_by_year(_facts(spark, root))


def compl_places_by_residence_value(spark, root):
    """Complementary places per year, distinct per residence and sector."""
    return measures.compl_places_by_residence_value(_facts(spark, root))


def compl_places_first_per_residence(spark, root):
    """Complementary places per year, first fact row per residence."""
    return measures.compl_places_first_per_residence(_facts(spark, root))


def housing_and_renewals_by_year(spark, root):
    """Housing stock, confirmed renewals and their percent, per year."""
    return measures.housing_and_renewals_by_year(_facts(spark, root))


def demand_by_residence(spark, root):
    """Distinct students per year, sector and residence."""
    return measures.demand_by_residence(_facts(spark, root))


def round4_demand_by_residence(spark, root):
    """Distinct round-4 students per year, sector and residence."""
    return measures.round4_demand_by_residence(_facts(spark, root))


def residence_tension(spark, root):
    """Pressure per residence and year."""
    return measures.residence_tension(_cube(spark, root, RESIDENCE_CAPACITY))


def top_residences_by_tension(spark, root):
    """The ten residences with the highest pressure per year."""
    return measures.top_residences_by_tension(_cube(spark, root, RESIDENCE_CAPACITY))


def yearly_change(spark, root):
    """Year-over-year change of demand and places."""
    return measures.yearly_change(_cube(spark, root))


def approx_demand_by_sector(spark, root):
    """Approximate distinct students per year and sector."""
    return measures.approx_demand_by_sector(_facts(spark, root))


def tier_eligibility_filter(spark, root):
    """Fact rows with an eligible social tier."""
    return measures.tier_eligibility_filter(_facts(spark, root))


def facts_sector_filter(spark, root):
    """Fact rows of the default year for every sector of the sector table."""
    t = _t(spark, root)
    facts = t.allocation_facts
    names = [r[0] for r in t.sector_ref.select("sector").collect()]
    return measures.facts_sector_filter(facts, _year(facts), names)


def demand_by_area(spark, root):
    """Distinct students per year and boundary area of their sector's centre."""
    t = _t(spark, root)
    return areas.demand_by_area(t.allocation_facts, _boundary_features(t.boundary_files))


def active_sectors(spark, root):
    """Active sectors of the default year and their distinct students."""
    facts = _facts(spark, root)
    return measures.active_sectors(facts, _year(facts))


def student_best_tier(spark, root):
    """Each student of the default year once, with the best tier."""
    facts = _facts(spark, root)
    return tiers.student_best_tier(facts, _year(facts))


def tier_matrix(spark, root):
    """Students per sector and tier for the default year (long form)."""
    facts = _facts(spark, root)
    return tiers.tier_matrix(facts, _year(facts))


def tier_share(spark, root):
    """Tier shares for the default year."""
    facts = _facts(spark, root)
    return tiers.tier_share(facts, _year(facts))


def shared_demand_by_sector_pair(spark, root):
    """Students who request in two sectors in one year, per pair of sectors."""
    return measures.shared_demand_by_sector_pair(_facts(spark, root))


def demand_without_renewals(spark, root):
    """Demand and pressure without the students who keep a room by a confirmed renewal."""
    t = _t(spark, root)
    return measures.demand_without_renewals(
        t.allocation_facts, etl.typed_renewals(t.renewal_rows).where(F.col("status") == etl.CONFIRMED))


def tier_table(spark, root):
    """Wide tier matrix for the default year."""
    facts = _facts(spark, root)
    return tiers.tier_table(facts, _year(facts))


# ------------------------------------------------------------------ reports

def year_series_long(spark, root):
    """Yearly chart series in long form."""
    return reports.year_series_long(_facts(spark, root))


def year_series_rescaled(spark, root):
    """Yearly pressures rescaled onto the count axis."""
    return reports.year_series_rescaled(_facts(spark, root))


def year_series_report(spark, root):
    """Trend-chart dataset over every sector."""
    return reports.year_series_report(_facts(spark, root))


def sector_table_report(spark, root):
    """Sector table of every year over every sector."""
    return reports.sector_table_report(_facts(spark, root))


def residence_table_report(spark, root):
    """Residence table of every year over every sector."""
    return reports.residence_table_report(_facts(spark, root))


def year_table_report(spark, root):
    """Yearly table over every sector."""
    return reports.year_table_report(_facts(spark, root))


def year_table_export(spark, root):
    """Yearly table as exported for download: adjusted pressure from all last-round students."""
    return reports.year_table_report(_facts(spark, root), last_round="all")


def basin_map_points(spark, root):
    """Basin map points of every year."""
    t = _t(spark, root)
    return maps.basin_map_points(t.allocation_facts, t.sector_ref)


def sector_map_points(spark, root):
    """Sector map points of every year, gross pressure."""
    return maps.sector_map_points(_facts(spark, root))


def basin_slugs(spark, root):
    """File-safe basin slugs."""
    return maps.basin_slugs(_t(spark, root).sector_ref)


def basin_export_partitioned(spark, root, out: str | None = None):
    """Write the basin points of every year, one folder per basin; read them back.

    Without ``out`` the export goes to a new folder under the session's
    checkpoint directory.
    """
    t = _t(spark, root)
    path = out or new_folder(spark, "basin-export")
    written = maps.export_basin_points(t.allocation_facts, t.sector_ref, None, path)
    return spark.read.schema(written.schema).parquet(path).select(*written.columns)


def publish_tables_from_exports(spark, root, out: str | None = None):
    """Write the enriched tables and the three report tables from the raw exports; return the sector table.

    Without ``out`` they go to a new folder under the session's checkpoint
    directory.
    """
    t = _t(spark, root)
    return season.publish(t, out or new_folder(spark, "season"))


def basin_reports(spark, root, out: str | None = None):
    """Write every basin's reports; return its ten residences under most pressure per year.

    Without ``out`` they go to a new folder under the session's checkpoint
    directory.
    """
    t = _t(spark, root)
    return basins.basin_reports(t.allocation_facts, t.sector_ref, out or new_folder(spark, "basin-reports"))


# ------------------------------------------------------------------ planning

def room_allocation(spark, root):
    """Who would get a room, round by round, by social tier."""
    return allocation.allocate_rooms(_facts(spark, root))


def round_flow(spark, root):
    """Students of each round and sector by the round and sector of their next request."""
    return flows.round_flow(_facts(spark, root))


def closure_shift(spark, root):
    """Where else the applicants of closed residence-years asked for a room."""
    t = _t(spark, root)
    return flows.closure_shift(t.request_rows, t.site_closures)


def closure_settlement(spark, root):
    """Where the applicants of closed residence-years end up, when full residences send students on."""
    t = _t(spark, root)
    return flows.closure_settlement(t.request_rows, t.site_closures, t.allocation_facts)


def common_paths(spark, root):
    """Paths through sectors that many students take over the rounds of a year."""
    return flows.common_paths(_facts(spark, root))


def residence_pressure_forecast(spark, root):
    """Next year's demand and pressure per residence, from the trend of past years."""
    return forecast.residence_pressure_forecast(_facts(spark, root))


def export_fault_list(spark, root, out: str | None = None):
    """Rows of the raw exports that a season run would drop or can't place, with the reason.

    The rows are also written with all their columns; without ``out`` to a new
    folder under the session's checkpoint directory.
    """
    return faults.export_fault_list(_t(spark, root), out or new_folder(spark, "faults"))
