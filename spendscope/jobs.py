"""Jobs: one function per published result, each taking a session and a source folder.

Every job reads the source extracts under ``folder`` (``name.parquet`` files
or ``name`` directories) and returns a DataFrame.  Jobs share the tables of
:class:`~spendscope.plans.refresh.Refresh`: the tables a job depends on are
written once per session and source version to a folder under the session's
shared folder (see :func:`spendscope.session.work_folder`) and read back, so
every step plans and runs over a stored table instead of the whole lineage,
and later jobs of the same session reuse what earlier ones stored.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.plans import changes, clean, comparisons, contexts, marts, measures, prices, profile, reports, run, runner, slices, texts
from spendscope.plans.marts import with_category
from spendscope.plans.refresh import DeliveryRefresh, Refresh
from spendscope.plans.runner import daily_run, rule_results, run_values
from spendscope.session import work_folder
from spendscope.sources.tables import read_stored, read_table, source_version, write_table
from spendscope.streaming.lines import ingest_lines, latest_lines

LOG = logging.getLogger(__name__)

# Stored refresh folder per (application, source folder, source version).
_STORES: dict[tuple[str, str, tuple], str] = {}


def stored_refresh(spark: SparkSession, folder: str) -> Refresh:
    """The refresh of ``folder`` whose tables are stored once per session and source version.

    A job needs few columns of the lines, so these are read from the source rather than copied.
    """
    key = (spark.sparkContext.applicationId, folder, source_version(spark, folder))
    if key not in _STORES:
        _STORES[key] = work_folder(spark, "tables")
    return Refresh.from_folder(spark, folder, store=_STORES[key], reuse=True, copy_lines=False)


def updated_refresh(spark: SparkSession, folder: str) -> Refresh:
    """The stored refresh of ``folder`` brought up to date with its delivery of new lines."""
    before = stored_refresh(spark, folder)
    return DeliveryRefresh(before, read_table(spark, folder, "contratacao_item_entrega"),
                           store=f"{before.store}-updated", reuse=True, tag=before.tag)


# -- slices ----------------------------------------------------------------

def catalog_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Latest in-group catalogue row of every studied item."""
    return stored_refresh(spark, folder).raw_catalogo


def item_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Every tender line of the studied items in the study years, copies included."""
    return stored_refresh(spark, folder).raw_item


def tender_header_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Every header publication of a tender with a sliced line."""
    return stored_refresh(spark, folder).raw_contratacao


def supplier_registry_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Latest registry row of each winner of a sliced line."""
    return stored_refresh(spark, folder).raw_fornecedor


# -- clean layer -----------------------------------------------------------

def supplier_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Document type, public document and check-digit result of every winner id."""
    return stored_refresh(spark, folder).stg_fornecedor_documento


def normalize_units(spark: SparkSession, folder: str) -> DataFrame:
    """Typed unit spellings of the slice with their normalised unit and line count."""
    return clean.unit_spellings(stored_refresh(spark, folder).raw_item)


def clean_items(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per sliced line with its exclusion reason."""
    return stored_refresh(spark, folder).stg_item


def valid_items_price_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines with the outlier flag and the two-pass quartile reference."""
    return stored_refresh(spark, folder).stg_item_valido


def clean_tenders(spark: SparkSession, folder: str) -> DataFrame:
    """Latest publication of each sliced tender header."""
    return stored_refresh(spark, folder).stg_contratacao


def latest_line_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: published rows, distinct lines, copies, superseded versions and ties."""
    return profile.line_versions(read_table(spark, folder, "contratacao_item"))


def approx_price_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Per comparison group: quartile reference from bounded-size sketches."""
    return clean.valid_group_reference(stored_refresh(spark, folder).stg_item, approx=True)


# -- star ------------------------------------------------------------------

def dim_item(spark: SparkSession, folder: str) -> DataFrame:
    """Item dimension with dense keys and categories."""
    return stored_refresh(spark, folder).dim_item


def dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier dimension of the winners of valid lines."""
    return stored_refresh(spark, folder).dim_fornecedor


def dim_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Agency dimension of the buyers of valid lines."""
    return stored_refresh(spark, folder).dim_orgao


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free calendar over the award dates of the valid lines."""
    return stored_refresh(spark, folder).dim_tempo


def fact_item_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase fact."""
    return stored_refresh(spark, folder).fato_item_compra


# -- marts and funnel --------------------------------------------------------

def mart_supplier_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier spend per category with the ABC curve."""
    return stored_refresh(spark, folder).mart_gasto_fornecedor


def mart_item_price(spark: SparkSession, folder: str) -> DataFrame:
    """Price dispersion per comparison group."""
    return stored_refresh(spark, folder).mart_preco_item


def mart_item_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Ceiling and conservative savings per comparison group."""
    return stored_refresh(spark, folder).mart_economia_item


def mart_category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per category."""
    return stored_refresh(spark, folder).mart_resumo_categoria


def quality_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """The reconciling data-quality funnel."""
    return stored_refresh(spark, folder).qualidade_resumo


def act_first(spark: SparkSession, folder: str) -> DataFrame:
    """Largest conservative savings among homogeneous, well-sampled groups."""
    return marts.act_first(stored_refresh(spark, folder).mart_economia_item)


def homogeneous_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: comparison groups and spend, and how much of it is homogeneous."""
    return marts.homogeneous_groups(stored_refresh(spark, folder).mart_economia_item)


def abc_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers and spend per ABC class and category."""
    return marts.abc_class_counts(stored_refresh(spark, folder).mart_gasto_fornecedor)


# -- profiles ----------------------------------------------------------------

def profile_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the share of source lines whose key fields are usable."""
    return profile.coverage(read_table(spark, folder, "contratacao_item"))


def profile_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue group: lines, items, agencies, suppliers, well-bought items."""
    return profile.groups(read_table(spark, folder, "contratacao_item"),
                          read_table(spark, folder, "catalogo_material"))


# -- measures and reports ----------------------------------------------------

def measure_supplier_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier share, dense position, cumulative share and class per category."""
    r = stored_refresh(spark, folder)
    return measures.measure_supplier_ranking(measures.star(r.fato_item_compra, items=r.dim_item))


def measures_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Headline measures per category."""
    r = stored_refresh(spark, folder)
    return measures.measures_by_category(measures.star(r.fato_item_compra, items=r.dim_item))


def measure_price_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Price measures per comparison group, with the median price paid."""
    r = stored_refresh(spark, folder)
    return measures.measure_price_by_group(r.fato_item_compra)


def measure_monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly spend, previous month, change and year to date."""
    r = stored_refresh(spark, folder)
    return measures.measure_monthly_spend(r.fato_item_compra, r.dim_tempo)


def measure_supplier_position_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier share, dense position, cumulative share and class per agency."""
    return measures.measure_supplier_position_by_agency(
        stored_refresh(spark, folder).fato_item_compra)


def report_spend_kpis_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Spend page KPI cards per calendar month."""
    r = stored_refresh(spark, folder)
    return measures.report_spend_kpis_by_month(measures.star(r.fato_item_compra, times=r.dim_tempo), r.dim_tempo)


def report_top_suppliers(spark: SparkSession, folder: str, categoria: str | None = None) -> DataFrame:
    """Top eight suppliers over all the data."""
    r = stored_refresh(spark, folder)
    return reports.report_top_suppliers(measures.star(r.fato_item_compra, items=r.dim_item, suppliers=r.dim_fornecedor), categoria)


def report_spend_breakdowns(spark: SparkSession, folder: str, categoria: str | None = None) -> DataFrame:
    """Spend by category, by month and for the top states."""
    r = stored_refresh(spark, folder)
    return reports.report_spend_breakdowns(measures.star(r.fato_item_compra, items=r.dim_item, times=r.dim_tempo), categoria)


def report_price_items(spark: SparkSession, folder: str, categoria: str | None = None) -> DataFrame:
    """Groups of the item codes with most spend above the third quartile."""
    r = stored_refresh(spark, folder)
    return reports.report_price_items(measures.star(r.fato_item_compra, items=r.dim_item), categoria)


def report_price_by_agency(spark: SparkSession, folder: str, categoria: str | None = None) -> DataFrame:
    """Spend above the third quartile by category and for the top agency names."""
    r = stored_refresh(spark, folder)
    return reports.report_price_by_agency(measures.star(r.fato_item_compra, items=r.dim_item, agencies=r.dim_orgao), categoria)


def report_savings(spark: SparkSession, folder: str, categoria: str | None = None) -> DataFrame:
    """Defensible saving for the top standard names and agency names."""
    r = stored_refresh(spark, folder)
    return reports.report_savings(measures.star(r.fato_item_compra, items=r.dim_item, agencies=r.dim_orgao), categoria)


def report_savings_by_category(spark: SparkSession, folder: str, categoria: str | None = None) -> DataFrame:
    """Ceiling, conservative and defensible saving per category."""
    r = stored_refresh(spark, folder)
    return reports.report_savings_by_category(measures.star(r.fato_item_compra, items=r.dim_item), categoria)


def report_kpis(spark: SparkSession, folder: str, categoria: str | None = None) -> DataFrame:
    """KPI cards over the whole data."""
    r = stored_refresh(spark, folder)
    return reports.report_kpis(measures.star(r.fato_item_compra, items=r.dim_item), categoria)


def report_all_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All numbers of the three pages, for every category and for all of them together."""
    r = stored_refresh(spark, folder)
    wide = measures.star(r.fato_item_compra, r.lookup("dim_item"), r.lookup("dim_fornecedor"), r.lookup("dim_orgao"), r.lookup("dim_tempo"))
    wide = wide.drop("id_compra_item", "id_compra", "sk_item", "data", "modalidade", "compras_comparaveis", "porte")  # in no report
    store = work_folder(spark, "pages")
    write_table(wide, store, "star")
    st = read_stored(spark, store, "star")
    choices = {reports.ALL_CATEGORIES: None} | {row.categoria: row.categoria for row in st.select("categoria").distinct().collect()}
    for filtro, categoria in choices.items():
        reports.page_numbers(st, filtro, categoria).write.mode("append").parquet(f"{store}/numbers")
    return spark.read.parquet(f"{store}/numbers")


def measures_in_context(spark: SparkSession, folder: str) -> DataFrame:
    """All measures by category, state and year, with every subtotal."""
    r = stored_refresh(spark, folder)
    st = measures.star(r.fato_item_compra, items=r.dim_item).withColumn("ano", F.year("data").cast("long"))
    return contexts.measures_in_context(st, by=["categoria", "sigla_uf", "ano"], subtotals=True)


def relative_measures_in_context(spark: SparkSession, folder: str) -> DataFrame:
    """How small suppliers stood among all suppliers in each month of 2025, per category and over all."""
    r = stored_refresh(spark, folder)
    st = measures.star(r.fato_item_compra, r.lookup("dim_item"), r.lookup("dim_fornecedor"), times=r.lookup("dim_tempo")).withColumn("ano", F.year("data"))
    return contexts.measures_in_context(
        st, contexts.RELATIVE_MEASURES, by=["inicio_do_mes", "categoria", "documento"],
        where={"porte": F.col("porte") == "ME", "ano": F.col("ano") == 2025}, subtotals=["categoria"])


# -- prices and deliveries ---------------------------------------------------

def base_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Price reference and saving per item and base unit, across packagings."""
    return prices.base_unit_prices(stored_refresh(spark, folder).stg_item_valido)


def screen_open_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Open tender lines whose estimated price is above what three quarters of buyers paid."""
    r = stored_refresh(spark, folder)
    return prices.screen_open_lines(r.raw_item, r.stg_item_valido)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after a delivery of new lines, with the codes of its items, suppliers and agencies."""
    r = updated_refresh(spark, folder)
    r.write_all()
    return changes.fact_with_codes(r.fato_item_compra, r.dim_item, r.dim_fornecedor, r.dim_orgao)


def explain_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Which kinds of line changes in a delivery moved the spend of each category."""
    after = updated_refresh(spark, folder)
    before = after.before
    return changes.explain_drift(with_category(before.fato_item_compra, before.dim_item),
                                 with_category(after.fato_item_compra, after.dim_item), before.stg_item)


# -- comparisons -------------------------------------------------------------

def explain_spend_change(spark: SparkSession, folder: str) -> DataFrame:
    """What prices, quantities, new and dropped items did to each category's spend from 2024 to 2025."""
    r = stored_refresh(spark, folder)
    return comparisons.explain_spend_change(with_category(r.fato_item_compra, r.dim_item))


def spend_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Spend of each award month as known at the end of each publication month."""
    return comparisons.spend_revisions(stored_refresh(spark, folder).raw_item)


def price_registration_savings(spark: SparkSession, folder: str) -> DataFrame:
    """What separate purchases would save at the price of those under price registration."""
    r = stored_refresh(spark, folder)
    return comparisons.price_registration_savings(r.fato_item_compra, r.dim_item, r.raw_contratacao)


def replace_tail_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Class C suppliers whose sales the class A suppliers of the category could take over."""
    r = stored_refresh(spark, folder)
    return comparisons.replace_tail_suppliers(with_category(r.fato_item_compra, r.dim_item), r.mart_gasto_fornecedor, r.dim_fornecedor)


# -- free texts --------------------------------------------------------------

def split_specifications(spark: SparkSession, folder: str) -> DataFrame:
    """Price reference of the comparison groups, split by the specification in the lines' texts."""
    return texts.split_specifications(stored_refresh(spark, folder).stg_item_valido, read_table(spark, folder, "contratacao_item_texto"))


def recover_uncoded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """A standard name for lines without a usable code; logs how many held-out lines get the right one."""
    lines, catalog = read_table(spark, folder, "contratacao_item"), read_table(spark, folder, "catalogo_material")
    store = work_folder(spark, "proposals")
    write_table(texts.recover_uncoded_lines(lines, catalog), store, "nomes")
    proposals = read_stored(spark, store, "nomes")
    report = texts.right_proposals(proposals, lines, catalog).first()
    LOG.info("%d held-out lines with a proposal, share of right ones: %s", report.propostas, report.certas)
    return proposals


# -- rules -----------------------------------------------------------------

def _violations(spark: SparkSession, folder: str, rule: str) -> DataFrame:
    r = stored_refresh(spark, folder)
    return runner.RULES[rule](r.table, r.sources.contratacao_item)


def rule_fact_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    return _violations(spark, folder, "fact_unique_key")


def rule_fact_dims_present(spark: SparkSession, folder: str) -> DataFrame:
    return _violations(spark, folder, "fact_dims_present")


def rule_fact_positive(spark: SparkSession, folder: str) -> DataFrame:
    return _violations(spark, folder, "fact_positive")


def rule_fact_total_eq_price_qty(spark: SparkSession, folder: str) -> DataFrame:
    return _violations(spark, folder, "fact_total_eq_price_qty")


def rule_fact_total_matches_clean(spark: SparkSession, folder: str) -> DataFrame:
    return _violations(spark, folder, "fact_total_matches_clean")


def rule_dim_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _violations(spark, folder, "dim_unique_keys")


def rule_supplier_cnpj_valid(spark: SparkSession, folder: str) -> DataFrame:
    return _violations(spark, folder, "supplier_cnpj_valid")


def rule_person_masked(spark: SparkSession, folder: str) -> DataFrame:
    return _violations(spark, folder, "person_masked")


def rule_reference_coherent(spark: SparkSession, folder: str) -> DataFrame:
    return _violations(spark, folder, "reference_coherent")


def rule_savings_coherent(spark: SparkSession, folder: str) -> DataFrame:
    return _violations(spark, folder, "savings_coherent")


def rule_shares_sum_to_one(spark: SparkSession, folder: str) -> DataFrame:
    return _violations(spark, folder, "shares_sum_to_one")


def rule_funnel_closes(spark: SparkSession, folder: str) -> DataFrame:
    return _violations(spark, folder, "funnel_closes")


def rule_slice_equals_source(spark: SparkSession, folder: str) -> DataFrame:
    return _violations(spark, folder, "slice_equals_source")


def rule_runner(spark: SparkSession, folder: str) -> DataFrame:
    """Violations, a sample of up to five and the verdict of all thirteen rules."""
    return rule_results(stored_refresh(spark, folder))


def check_finished_run(spark: SparkSession, folder: str) -> DataFrame:
    """The rules on the tables of a finished run, after the source has received a delivery of new lines."""
    r = stored_refresh(spark, folder)
    r.tables()
    lines = r.sources.contratacao_item.unionByName(read_table(spark, folder, "contratacao_item_entrega"))
    return runner.check_finished_run(r.store, lines)


# -- run checks --------------------------------------------------------------

def flatten_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted reference values, one named number per row."""
    return run.flatten_reference(read_table(spark, folder, "referencia_aceita"))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every table of the refresh."""
    return run.table_row_counts(stored_refresh(spark, folder).tables())


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-run control totals recomputed from the fact."""
    return run.control_totals(stored_refresh(spark, folder).fato_item_compra)


def control_totals_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per-category control values recomputed from the fact."""
    r = stored_refresh(spark, folder)
    return run.control_totals_by_category(r.fato_item_compra, r.dim_item)


def drift_compare(spark: SparkSession, folder: str) -> DataFrame:
    """What changed, vanished or appeared against the accepted reference."""
    reference, current = run_values(stored_refresh(spark, folder))
    return run.drift(reference, current)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: rules failed, values compared, drifts and acceptance."""
    r = stored_refresh(spark, folder)
    reference, current = run_values(r)
    return run.run_summary(rule_results(r), run.drift(reference, current),
                           reference, current)


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run: all tables written in order, rules, drift and the run record.

    Tables go to a new run folder under the session's shared work folder;
    the result is the stored run record.
    """
    return daily_run(spark, folder, work_folder(spark, "refresh"))


def streaming_line_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Tender-line publications read as a stream, kept as the latest version per line."""
    state = work_folder(spark, "lines")
    catalog = slices.catalog_slice(read_table(spark, folder, "catalogo_material"))
    ingest_lines(spark, folder, catalog, state)
    return latest_lines(spark, state)
