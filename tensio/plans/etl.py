"""Batch ETL: raw exports → enriched wish table and enriched stock table.

Inputs are the raw tables described in ``tensio.sources.tables``. The steps,
in the order the job runs them:

1. ``repair_requests``   fill residence names down the export, drop unnamed
                         rows and rows of closed residence-years;
2. ``recode_sectors``    current sector from ordered residence / legacy-sector rules;
3. ``recode_rounds``     round labels to 'Tour k', plus the round number;
4. ``geocode_sectors``   sector centroid on each row;
5. ``stock_by_residence_year`` / ``attach_stock``     yearly housing stock;
6. ``renewal_summary`` / ``attach_renewals``          renewal counts;
7. ``capacity_sheet_totals`` → ``attach_capacity``    places per round from
                         each yearly sheet (single-round rule for 2021, four
                         rounds for 2022-2024, zero for years without a sheet);
8. ``capacity_only_rows`` stock residence-years nobody asked for, appended so
                         that capacity is counted for them too.

Everything is a DataFrame transform; lookup tables (aliases, rules, sectors,
closures) are joined by broadcast only after a row-count check.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tensio.functions.nulls import ratio, round_half_up, sum0
from tensio.functions.text import extract_digits, squish
from tensio.operators.fill import DEFAULT_CHUNK_ROWS, fill_down
from tensio.operators.joins import join_ns, join_small
from tensio.operators.numbering import number_rows, running_offset
from tensio.operators.staging import stage

WISH_COLUMNS = ["row_no", "residence", "year", "sector", "round_label", "student", "tier"]
# Key and position columns of the sheets; every other numeric column is a
# quantity summed per residence.
SHEET_KEYS = ["row_no", "sheet_year"]
STOCK_KEYS = ["row_no", "year"]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the numeric columns of ``df`` in schema order, minus ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


# Summary rows written into the sheets rather than residences.
TOTAL_ROW = "TOTAL"
# Round labels as the exports write them, and the normalised label.
ROUND_LABELS = {
    "Sous-Phase 1": "Tour 1", "Sous-Phase 2": "Tour 2",
    "Sous-Phase 3": "Tour 3", "Sous-Phase 4": "Tour 4",
    "2024 sous-phase 1": "Tour 1", "2024 sous-phase 2": "Tour 2",
    "2024 sous-phase 3": "Tour 3", "2024 sous-phase 4": "Tour 4",
    "Tour Unique 2021": "Tour 1",
}
# Name prefix per alias kind.
NAME_PREFIX = {"Cite": "Cité", "Residence": "Résidence"}
DEFAULT_PREFIX = "Résidence"
# Status of a confirmed renewal, compared exactly.
CONFIRMED = "Confirmée"
# Year whose sheet has a single round (all others have four); years of the residence totals.
SINGLE_ROUND_YEAR = 2021
FOUR_ROUND_YEARS = (2022, 2023, 2024)


# --------------------------------------------------------------------------- requests

def repair_requests(request_rows: DataFrame, closures: DataFrame,
                    chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Carry residence names down the export and drop unusable rows.

    Each row takes its own residence or the nearest earlier non-null one in
    ``row_no`` order; rows before the first named row are dropped, then rows
    whose exact (residence, year) is a closed residence-year (a null year
    never matches a closure).
    """
    filled = fill_down(request_rows.select(*WISH_COLUMNS), "residence", "row_no",
                       chunk_rows=chunk_rows)
    named = filled.where(F.col("residence").isNotNull())
    kept = join_small(named, closures.select("residence", "year"),
                      ["residence", "year"], how="left_anti")
    return kept.select(*WISH_COLUMNS)


def repair_counts(request_rows: DataFrame, closures: DataFrame,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Rows kept and dropped by ``repair_requests``, by reason (one row per reason)."""
    filled = fill_down(request_rows.select("row_no", "residence", "year"), "residence",
                       "row_no", chunk_rows=chunk_rows)
    closed = closures.select("residence", "year").distinct().withColumn("__closed", F.lit(True))
    tagged = join_small(filled, closed, ["residence", "year"])
    reason = (F.when(F.col("residence").isNull(), F.lit("no_residence"))
              .when(F.col("__closed"), F.lit("closed_residence_year"))
              .otherwise(F.lit("kept")))
    return tagged.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def recode_sectors(wishes: DataFrame, rules: DataFrame) -> DataFrame:
    """Assign the current sector with the ordered rules.

    Passes 1 and 2 map exact residence names to a sector (pass 2 applied
    after pass 1); pass 3 maps a legacy sector name, as left by passes 1-2, to
    its current name. Unmatched values, null included, stay unchanged. When a
    pass lists one key twice, the smallest target wins.
    """
    out = wishes
    for rule_pass in (1, 2):
        by_res = (rules.where(F.col("rule_pass") == rule_pass)
                  .where(F.col("residence").isNotNull())
                  .groupBy("residence").agg(F.min("sector").alias("__to")))
        out = (join_small(out, by_res, ["residence"])
               .withColumn("sector", F.coalesce("__to", "sector")).drop("__to"))
    by_old = (rules.where(F.col("rule_pass") == 3).where(F.col("old_sector").isNotNull())
              .groupBy(F.col("old_sector").alias("sector")).agg(F.min("sector").alias("__to")))
    return (join_small(out, by_old, ["sector"])
            .withColumn("sector", F.coalesce("__to", "sector")).drop("__to"))


def recode_rounds(df: DataFrame) -> DataFrame:
    """Normalise ``round_label`` to 'Tour k' and add ``round_no`` (its digits)."""
    mapping = F.create_map(*[F.lit(x) for kv in ROUND_LABELS.items() for x in kv])
    label = F.coalesce(mapping[F.col("round_label")], F.col("round_label"))
    return (df.withColumn("round_label", label)
            .withColumn("round_no", extract_digits("round_label")))


def geocode_sectors(df: DataFrame, sector_ref: DataFrame) -> DataFrame:
    """Attach the sector centroid (``lat``, ``lon``); unknown or null sector gives nulls."""
    ref = sector_ref.groupBy("sector").agg(F.min("lat").alias("lat"), F.min("lon").alias("lon"))
    return join_small(df.drop("lat", "lon"), ref, ["sector"])


def residence_sector_dim(recoded: DataFrame) -> DataFrame:
    """Distinct (residence, sector) pairs of the recoded requests; null sector is a value."""
    return recoded.select("residence", "sector").distinct()


def duplicate_key_check(dim: DataFrame) -> DataFrame:
    """Residences with two or more rows in the residence-sector dimension."""
    return (dim.groupBy("residence").agg(F.count(F.lit(1)).alias("n_sectors"))
            .where(F.col("n_sectors") >= 2))


# --------------------------------------------------------------------------- names

def standardise_names(df: DataFrame, aliases: DataFrame, column: str = "residence",
                      output: str = "residence") -> DataFrame:
    """Canonical residence name for the raw names in ``column``.

    A raw name equal to an alias (exact text) becomes ``prefix + ' ' +
    base_name``, the prefix being 'Cité' or 'Résidence' by the alias kind;
    any other name becomes 'Résidence ' + the raw name. Not idempotent.
    """
    kind = F.col("kind")
    prefix = F.when(kind == "Cite", F.lit(NAME_PREFIX["Cite"])).otherwise(
        F.lit(NAME_PREFIX["Residence"]))
    lookup = (aliases.groupBy(F.col("alias").alias("__alias"))
              .agg(F.min(F.concat(prefix, F.lit(" "), F.col("base_name"))).alias("__canon")))
    joined = join_small(df.withColumn("__alias", F.col(column)), lookup, ["__alias"])
    fallback = F.concat(F.lit(DEFAULT_PREFIX + " "), F.col(column))
    return (joined.withColumn(output, F.coalesce("__canon", fallback))
            .drop("__alias", "__canon"))


def residence_names(capacity_rows: DataFrame, stock_rows: DataFrame,
                    aliases: DataFrame) -> DataFrame:
    """Canonical name of every distinct raw residence name of the sheets."""
    raw = (capacity_rows.select(F.col("residence").alias("raw_name"))
           .unionByName(stock_rows.select(F.col("residence").alias("raw_name")))
           .where(F.col("raw_name").isNotNull()).distinct())
    return standardise_names(raw, aliases, "raw_name", "residence")


# --------------------------------------------------------------------------- sheets

def sheet_sums(capacity_rows: DataFrame, aliases: DataFrame,
               chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``capacity_sheet_totals`` with the closed residence-years still in it."""
    filled = fill_down(capacity_rows, "residence", "row_no", within=["sheet_year"],
                       chunk_rows=chunk_rows)
    kept = filled.where(F.col("residence").isNotNull() & (F.col("residence") != TOTAL_ROW))
    numerics = numeric_columns(capacity_rows, SHEET_KEYS)
    summed = kept.groupBy("sheet_year", F.col("residence").alias("raw_name")).agg(
        *[sum0(c).alias(c) for c in numerics])
    named = standardise_names(summed, aliases, "raw_name", "residence")
    return named.select("sheet_year", "raw_name", "residence", *numerics)


def capacity_sheet_totals(capacity_rows: DataFrame, aliases: DataFrame, closures: DataFrame,
                          chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per sheet and raw residence name, the sum of every numeric column.

    Residence names are filled down within each sheet, 'TOTAL' and unnamed
    rows dropped, numbers summed (0 when all null), the name standardised and
    closed residence-years removed. Two aliases of one residence stay two rows.
    """
    sums = sheet_sums(capacity_rows, aliases, chunk_rows)
    closed = closures.select("residence", F.col("year").alias("sheet_year"))
    return join_small(sums, closed, ["residence", "sheet_year"], how="left_anti").select(*sums.columns)


def name_reconciliation(sheet_totals: DataFrame, wishes: DataFrame,
                        sheet_years: list[int] | None = None) -> DataFrame:
    """Residence names found only in a sheet or only in the request export, per sheet year.

    ``sheet_years`` defaults to the distinct years of ``sheet_totals`` (a
    handful of values read on the driver). Each request name is matched
    against the sheets that contain it, and the sheets that do not are listed
    with ``array_except``, so no name is paired with every sheet by a join.
    """
    sheet = sheet_totals.select("sheet_year", "residence").distinct()
    if sheet_years is None:
        sheet_years = sorted(r[0] for r in sheet.select("sheet_year").distinct().collect())
    requests = wishes.select("residence").where(F.col("residence").isNotNull()).distinct()
    sheet_only = (sheet.join(requests, ["residence"], "left_anti")
                  .withColumn("side", F.lit("sheet_only")))
    present = (requests.join(sheet, ["residence"], "left")
               .groupBy("residence")
               .agg(F.collect_set("sheet_year").alias("__in")))
    all_years = F.array(*[F.lit(int(y)) for y in sheet_years]) if sheet_years else \
        F.array().cast("array<int>")
    requests_only = present.select(
        F.explode(F.array_except(all_years, F.col("__in"))).alias("sheet_year"),
        "residence").withColumn("side", F.lit("requests_only"))
    return (sheet_only.unionByName(requests_only)
            .select("sheet_year", "side", "residence"))


def stock_by_residence_year(stock_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Cleaned stock: numeric columns summed per raw residence and year, name standardised."""
    kept = stock_rows.where(F.col("residence").isNotNull() & F.col("housing_units").isNotNull()
                            & (F.col("residence") != TOTAL_ROW))
    numerics = numeric_columns(stock_rows, STOCK_KEYS)
    summed = kept.groupBy(F.col("residence").alias("raw_name"), "year").agg(
        *[sum0(c).alias(c) for c in numerics])
    named = standardise_names(summed, aliases, "raw_name", "residence")
    return named.select("raw_name", "year", "residence", *numerics)


def attach_stock(wishes: DataFrame, stock: DataFrame) -> DataFrame:
    """Attach ``housing_units`` by exact (residence, year), null year matching null year.

    A key matched by two stock rows (two raw names) yields two rows.
    """
    right = stock.select("residence", "year", "housing_units")
    return join_ns(wishes.drop("housing_units"), right, ["residence", "year"], how="left")


def stock_with_sector(stock: DataFrame, dim: DataFrame) -> DataFrame:
    """Enriched stock table: each stock row with its residence's sector(s)."""
    out = join_ns(stock, dim, ["residence"], how="left", null_safe=False)
    return out.select("residence", "year", "housing_units", "sector")


# --------------------------------------------------------------------------- renewals

def year_of_text(column: str) -> Column:
    """A year written as text, also as '2023.0' or ' 2024'; null if unreadable."""
    return F.trim(column).try_cast("double").try_cast("int")


def typed_renewals(renewal_rows: DataFrame) -> DataFrame:
    """Renewal rows of named residences, with the year text read as a number (null if unreadable)."""
    kept = renewal_rows.where(F.col("residence").isNotNull() & (F.col("residence") != TOTAL_ROW)
                              & F.col("year").isNotNull())
    return kept.withColumn("year", year_of_text("year"))


def renewal_summary(renewal_rows: DataFrame, dim: DataFrame) -> DataFrame:
    """Renewal requests, confirmed renewals and acceptance percent per residence, year, sector.

    The year text is read as a number ('2023.0' and ' 2024' are read; an
    unreadable year becomes a null-year group). The sector comes from the
    residence-sector dimension (several sectors duplicate the counts).
    """
    # counted before the sector is attached: a busy residence is a few rows by then
    counts = typed_renewals(renewal_rows).groupBy("residence", "year").agg(
        F.count(F.lit(1)).alias("renewal_requests"),
        F.count_if(F.col("status") == CONFIRMED).alias("renewals_confirmed"))
    with_sector = join_ns(counts, dim, ["residence"], how="left", null_safe=False).select(
        "residence", "year", "sector", "renewal_requests", "renewals_confirmed")
    return with_sector.withColumn(
        "acceptance_pct",
        round_half_up(ratio("renewals_confirmed", "renewal_requests") * 100, 2))


def renewals_by_year(summary: DataFrame) -> DataFrame:
    """Renewal counts re-aggregated to the year."""
    return summary.groupBy("year").agg(
        F.sum("renewal_requests").alias("renewal_requests"),
        F.sum("renewals_confirmed").alias("renewals_confirmed"))


def attach_renewals(wishes: DataFrame, summary: DataFrame) -> DataFrame:
    """Attach renewal counts by exact (residence, year); several sectors give several rows."""
    right = summary.select("residence", "year", "renewal_requests", "renewals_confirmed",
                           "acceptance_pct")
    return join_ns(wishes, right, ["residence", "year"], how="left")


# --------------------------------------------------------------------------- capacity

PLACE_COLUMNS = ["places_r1", "places_r2", "places_r3", "places_r4", "places_total",
                 "places_compl"]


def capacity_single_round(sheet_totals: DataFrame, year: int = SINGLE_ROUND_YEAR) -> DataFrame:
    """Places of the single-round sheet: first-round places, complementary, total."""
    s = sheet_totals.where(F.col("sheet_year") == year)
    return s.select("raw_name", "residence",
                    F.col("tour_21_22").alias("places_r1"),
                    F.col("phase_c").alias("places_compl"),
                    F.col("tour_21_22").alias("places_total"))


def _request_keys(wishes: DataFrame) -> DataFrame:
    """The values of a request row that its places depend on, each combination once.

    Places are worked out on these few rows and joined to the requests once,
    so a residence with very many requests does not weigh on the steps before.
    """
    return wishes.select("year", "residence", "round_label").distinct()


def _round_places(sheet_totals: DataFrame, wishes: DataFrame) -> DataFrame:
    """Per row of ``wishes`` (all of four-round years): places per round and complementary.

    A row labelled 'Tour k' takes reservations k of each matched sheet row
    when not null, else 0; other rounds are 0. The complementary places are
    the sheet's phase_c (null without a sheet row). Rows are duplicated when
    a residence matches two sheet rows.
    """
    sheet = sheet_totals.select(
        "residence", F.col("sheet_year").alias("year"),
        *[F.col(f"reservations{k}").alias(f"__res{k}") for k in range(1, 5)],
        F.col("phase_c").alias("__phase_c"))
    rows = join_ns(wishes, sheet, ["residence", "year"], how="left", null_safe=False)
    cols = {}
    for k in range(1, 5):
        hit = (F.col("round_label") == f"Tour {k}") & F.col(f"__res{k}").isNotNull()
        cols[f"places_r{k}"] = F.when(F.coalesce(hit, F.lit(False)), F.col(f"__res{k}")).otherwise(
            F.lit(0.0))
    cols["places_compl"] = F.col("__phase_c")
    return rows.withColumns(cols).drop(*[f"__res{k}" for k in range(1, 5)], "__phase_c")


def _residence_totals(rows: DataFrame) -> DataFrame:
    """Per (year, residence): sum of the non-null maxima of the five place columns.

    Null only when all five maxima are null. Computed with a partial
    aggregation (one small row per residence-year), never a window over a
    residence, so a residence holding a large share of the rows stays cheap.
    """
    parts = ["places_r1", "places_r2", "places_r3", "places_r4", "places_compl"]
    maxima = rows.groupBy("year", "residence").agg(*[F.max(c).alias(c) for c in parts])
    total = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0.0)) for c in parts])
    any_set = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in parts])
    return maxima.select("year", "residence", F.when(any_set, total).alias("places_total"))


def capacity_total_per_residence(wishes: DataFrame, sheet_totals: DataFrame,
                                 years: tuple[int, ...] = FOUR_ROUND_YEARS) -> DataFrame:
    """Total places per (year, residence) with request rows, for the four-round years."""
    keys = _request_keys(wishes.where(F.col("year").isin(list(years))))
    return _residence_totals(_round_places(sheet_totals, keys))


def capacity_of_keys(keys: DataFrame, sheet_totals: DataFrame, sheet_years: DataFrame,
                     single_year: int = SINGLE_ROUND_YEAR) -> DataFrame:
    """Attach places per round, in total and complementary to rows of (year, residence, round_label).

    * single-round year: ``places_r1`` = the sheet's first-round places, 0
      without a match; ``places_compl`` = phase_c, 0 without a match; total = r1;
    * every other year with a sheet: ``_round_places`` plus the residence-year total;
    * years without a sheet, a null year included: all places 0.

    ``sheet_years`` lists the years that have a capacity sheet.
    """
    has_sheet = (sheet_years.select(F.col("sheet_year").alias("year")).distinct()
                 .withColumn("__has_sheet", F.lit(True)))
    tagged = join_small(keys, has_sheet, ["year"])
    handled = F.col("__has_sheet").isNotNull()
    others = tagged.where(~handled).drop("__has_sheet").withColumns(
        {c: F.lit(0.0) for c in PLACE_COLUMNS})

    single_sheet = capacity_single_round(sheet_totals, single_year).select(
        "residence", F.col("places_r1").alias("__r1"), F.col("places_compl").alias("__pc"))
    single = join_ns(tagged.where(handled & (F.col("year") == single_year)).drop("__has_sheet"),
                     single_sheet, ["residence"], how="left", null_safe=False)
    single = single.withColumns({
        "places_r1": F.coalesce("__r1", F.lit(0.0)),
        "places_r2": F.lit(0.0), "places_r3": F.lit(0.0), "places_r4": F.lit(0.0),
        "places_compl": F.coalesce("__pc", F.lit(0.0)),
    }).withColumn("places_total", F.col("places_r1")).drop("__r1", "__pc")

    four = _round_places(sheet_totals, tagged.where(handled & (F.col("year") != single_year))
                         .drop("__has_sheet"))
    four = join_ns(four, _residence_totals(four), ["year", "residence"], how="left",
                   null_safe=False)
    return single.unionByName(four).unionByName(others)


def attach_capacity(wishes: DataFrame, sheet_totals: DataFrame, sheet_years: DataFrame,
                    single_year: int = SINGLE_ROUND_YEAR) -> DataFrame:
    """Attach the places of ``capacity_of_keys`` to each recoded request row.

    A request row is repeated when its residence matches several sheet rows.
    """
    base = wishes.drop(*[c for c in PLACE_COLUMNS if c in wishes.columns])
    places = capacity_of_keys(_request_keys(base), sheet_totals, sheet_years, single_year)
    return join_ns(base, places, ["year", "residence", "round_label"], how="left")


LOSS_OUTCOMES = ["closed", "no_request", "no_round", "attached"]


def places_lost_by_year(sums: DataFrame, wishes: DataFrame, closures: DataFrame,
                        single_year: int = SINGLE_ROUND_YEAR) -> DataFrame:
    """Places of each capacity sheet by what becomes of them, four rows per sheet year.

    ``sums`` are the ``sheet_sums``, ``wishes`` the repaired requests with
    normalised round labels. Places are lost when the residence is ``closed``
    that year, has ``no_request``, or (places of round k) has ``no_round``
    labelled 'Tour k'; all others are ``attached`` to requests.
    """
    rounds = range(1, 5)
    requested = wishes.groupBy("residence", F.col("year").alias("sheet_year")).agg(
        *[F.coalesce(F.bool_or(F.col("round_label") == f"Tour {k}"), F.lit(False)).alias(f"__held{k}") for k in rounds])
    closed = closures.select("residence", F.col("year").alias("sheet_year")).distinct().withColumn("__closed", F.lit(True))
    rows = join_small(join_ns(sums, requested, ["residence", "sheet_year"], null_safe=False),
                      closed, ["residence", "sheet_year"])

    def value(column: str, held) -> F.Column:
        outcome = F.when(F.col("__closed"), "closed").when(F.col("__held1").isNull(), "no_request").when(
            ~held, "no_round").otherwise("attached")
        return F.struct(outcome.alias("outcome"), F.col(column).alias("places"))

    single = F.array(value("tour_21_22", F.lit(True)))
    several = F.array(*[value(f"reservations{k}", F.col(f"__held{k}")) for k in rounds],
                      value("phase_c", F.lit(True)))
    values = rows.select("sheet_year", F.explode(
        F.when(F.col("sheet_year") == single_year, single).otherwise(several)).alias("v"))
    sums_by_outcome = values.groupBy("sheet_year").agg(
        *[sum0(F.when(F.col("v.outcome") == o, F.col("v.places"))).alias(o) for o in LOSS_OUTCOMES])
    return sums_by_outcome.unpivot(["sheet_year"], LOSS_OUTCOMES, "outcome", "places")


def years_without_sheet(wishes: DataFrame, capacity_rows: DataFrame) -> DataFrame:
    """Request rows of years without a capacity sheet (null year kept), all places 0."""
    sheets = capacity_rows.select(F.col("sheet_year").alias("year")).distinct()
    rows = join_small(wishes, sheets, ["year"], how="left_anti")
    return rows.withColumns({c: F.lit(0.0) for c in PLACE_COLUMNS})


def capacity_only_rows(stock: DataFrame, wishes: DataFrame, dim: DataFrame) -> DataFrame:
    """Stock residence-years with no request row, shaped as capacity-only fact rows.

    Stock keys (residence, year, housing_units) get their residence repaired
    (newlines to spaces, white space trimmed and collapsed) and are kept when
    no request row has that (residence, year), null year matching null year.
    The sector is the residence's only sector in the dimension, else null.
    """
    keys = (stock.select(squish("residence").alias("residence"), "year", "housing_units")
            .distinct())
    requested = wishes.select("residence", "year").distinct()
    missing = join_ns(keys, requested, ["residence", "year"], how="left_anti")
    one_sector = (dim.groupBy("residence")
                  .agg(F.count(F.lit(1)).alias("__n"), F.first("sector").alias("__s"))
                  .select("residence", F.when(F.col("__n") == 1, F.col("__s")).alias("sector")))
    return join_ns(missing, one_sector, ["residence"], how="left", null_safe=False).select(
        "residence", "year", "housing_units", "sector")


# --------------------------------------------------------------------------- full job

FACT_COLUMNS = ["fact_id", "year", "sector", "residence", "student", "round_label", "tier",
                "housing_units", "places_r1", "places_r2", "places_r3", "places_r4",
                "places_total", "places_compl", "renewal_requests", "renewals_confirmed",
                "acceptance_pct", "lat", "lon"]


def recoded_requests(request_rows: DataFrame, closures: DataFrame, rules: DataFrame,
                     chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Repaired requests with current sector and normalised round label."""
    wishes = repair_requests(request_rows, closures, chunk_rows)
    return recode_rounds(recode_sectors(wishes, rules))


def build_facts(t, chunk_rows: int = DEFAULT_CHUNK_ROWS, recoded: DataFrame | None = None
                ) -> DataFrame:
    """The enriched wish table from the raw tables ``t`` (a ``Tables``-like object).

    One row per repaired request row (more when a key matches several stock,
    renewal or sheet rows), plus one capacity-only row per stock
    residence-year without requests. ``fact_id`` numbers the request rows from
    1 in file order and the capacity-only rows from -1 downwards.
    """
    if recoded is None:
        # the repaired requests feed four branches (rows, dimension, renewals,
        # capacity-only rows); staging them runs the fill-down once
        recoded, _ = stage(recoded_requests(t.request_rows, t.site_closures,
                                            t.sector_rules, chunk_rows), "requests")
    dim = residence_sector_dim(recoded)
    stock = stock_by_residence_year(t.stock_rows, t.site_aliases)
    renewals = renewal_summary(t.renewal_rows, dim)
    sheets = capacity_sheet_totals(t.capacity_rows, t.site_aliases, t.site_closures, chunk_rows)

    # everything that depends on residence, year and round is attached to the
    # distinct keys first, so the requests are joined once
    values = capacity_of_keys(_request_keys(recoded), sheets, t.capacity_rows)
    values = attach_renewals(attach_stock(values, stock), renewals)
    rows = geocode_sectors(with_fact_ids(recoded, chunk_rows, values, ["year", "residence", "round_label"]),
                           t.sector_ref)

    extra = capacity_only_rows(stock, recoded, dim)
    extra = geocode_sectors(extra, t.sector_ref)
    # capacity-only rows get negative ids -1, -2, ... in a stable order, so they
    # never collide with request ids
    order = [F.asc_nulls_last(c) for c in ("residence", "year", "housing_units", "sector")]
    extra = number_rows(extra, order, "fact_id").withColumn("fact_id", -F.col("fact_id"))
    for c in ["student", "round_label", "tier"]:
        extra = extra.withColumn(c, F.lit(None).cast("string"))
    for c in PLACE_COLUMNS + ["acceptance_pct", "renewal_requests", "renewals_confirmed"]:
        extra = extra.withColumn(c, F.lit(None).cast("double"))

    typed = {c: F.col(c).cast("double") for c in
             ["renewal_requests", "renewals_confirmed"]}
    return (rows.withColumns(typed).select(*FACT_COLUMNS)
            .unionByName(extra.select(*FACT_COLUMNS)))


# Order of the copies of one request row
COPY_ORDER = ["housing_units", "sector", "renewal_requests", "renewals_confirmed", "places_r1", "places_r2",
              "places_r3", "places_r4", "places_total", "places_compl", "acceptance_pct"]


def with_fact_ids(rows: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS, values: DataFrame | None = None,
                  keys: Sequence[str] = ("row_no",)) -> DataFrame:
    """Request rows with their attached ``values`` and a unique, deterministic ``fact_id`` 1, 2, 3 ...

    ``values`` has one row or more for the ``keys`` of every request row;
    without it, ``rows`` have their values already and repeat their ``row_no``.

    Ids follow the request order (``row_no``); the copies of one request row
    fanned out by several matches (stock, renewal sectors, sheet rows) take
    consecutive ids in a fixed order of their attached values. Copies are
    numbered among the values of a key, before the requests are joined; each
    request row's first id is the number of copies of all earlier rows, a
    chunked running sum over one row per request row
    (``tensio.operators.numbering``), so any fan-out is numbered exactly.
    """
    if values is None:
        rows, values = rows.select("row_no").distinct(), rows
    copies = Window.partitionBy(*keys)
    order = copies.orderBy(*[F.asc_nulls_last(c) for c in COPY_ORDER if c in values.columns])
    # staged, as it is read twice and Spark then knows whether it is small enough to broadcast
    tagged, _ = stage(values.withColumns({"__copy": F.row_number().over(order),
                                          "__copies": F.count(F.lit(1)).over(copies)}), "request-values")
    counts = tagged.where(F.col("__copy") == 1).select(*keys, "__copies")
    firsts = running_offset(join_ns(rows, counts, keys), "row_no", "__copies", "__first", chunk_rows)
    out = join_ns(firsts.drop("__copies"), tagged.drop("__copies"), keys)
    return (out.withColumn("fact_id", (F.col("__first") + F.col("__copy")).cast("bigint"))
            .drop("__copy", "__first"))


def build_stock(t, chunk_rows: int = DEFAULT_CHUNK_ROWS, recoded: DataFrame | None = None
                ) -> DataFrame:
    """The enriched stock table: cleaned stock with the residence's sector."""
    recoded = recoded if recoded is not None else recoded_requests(
        t.request_rows, t.site_closures, t.sector_rules, chunk_rows)
    return stock_with_sector(stock_by_residence_year(t.stock_rows, t.site_aliases),
                             residence_sector_dim(recoded))
