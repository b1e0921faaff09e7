"""The refresh: the eighteen tables of one run, from the sources to the marts.

``Refresh`` names every table of the run as a lazily built DataFrame.  Used
as is, a table is a plan over the sources and Spark reuses identical
shuffles inside one query.  With a ``store`` folder (a shared folder the
whole cluster reads), each table is written once, in dependency order, and
read back, so later steps start from the stored table instead of the whole
lineage and a lost executor only costs the step that was running.
``DeliveryRefresh`` brings the tables of an earlier run up to date with newly
published lines.
"""

from __future__ import annotations

import threading
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendscope.plans import clean, marts, quality, slices, star
from spendscope.plans.rules import row_counts
from spendscope.session import as_lookup
from spendscope.sources.tables import SourceTables, source_version, stored_version, version_tag, write_table

# The stored tables in the order a refresh writes them.
TABLE_ORDER = [
    "raw_catalogo", "raw_item", "raw_contratacao", "raw_fornecedor",
    "stg_fornecedor_documento", "stg_item", "stg_item_valido", "stg_contratacao",
    "dim_item", "dim_fornecedor", "dim_orgao", "dim_tempo", "fato_item_compra",
    "mart_gasto_fornecedor", "mart_preco_item", "mart_economia_item", "mart_resumo_categoria",
    "qualidade_resumo",
]


# Tables a refresh writes at the same time.
PARALLEL_WRITES = 4

# One lock per stored table path: jobs of one session running in several threads
# check and write a table one at a time, so a table is never written twice at once.
_TABLE_LOCKS: defaultdict[str, threading.Lock] = defaultdict(threading.Lock)
_LOCKS_GUARD = threading.Lock()


def _table_lock(path: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _TABLE_LOCKS[path]


@dataclass(frozen=True)
class Step:
    """One table write of a run: its place, rows, seconds, and the error that stopped it."""

    tabela: str
    ordem: int
    linhas: int | None
    segundos: float
    falhou: bool
    erro: str | None


class Refresh:
    """All tables of one run over ``sources``.

    ``store``: folder of this run where tables are written and read back
    from; ``None`` keeps every table a lazy plan.  ``reuse``: with a store,
    keep a table that was written whole from the same ``tag`` (the state of the
    sources) instead of recomputing it, as after a stopped run.  ``copy_lines``:
    make later tables from the stored slice of the lines; without it they are made from
    the source, and the slice is only written if it is asked for itself.
    """

    def __init__(self, sources: SourceTables, store: str | None = None, reuse: bool = False, tag: str = "table", copy_lines: bool = True):
        self.sources = sources
        self.store = store
        self.reuse = reuse
        self.tag = tag
        self.copy_lines = copy_lines
        self._paths: dict[str, str] = {}
        self._counts: dict[str, dict[str, int]] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, store: str | None = None,
                    reuse: bool = False, copy_lines: bool = True) -> "Refresh":
        return cls(SourceTables.read(spark, folder), store=store, reuse=reuse,
                   tag=version_tag(source_version(spark, folder)), copy_lines=copy_lines)

    @property
    def spark(self) -> SparkSession:
        return self.sources.contratacao_item.sparkSession

    def _stored(self, name: str, plan, store: str | None = None) -> DataFrame:
        if self.store is None:
            return plan()
        store = store or self.store
        # A table is written at most once per refresh, even when several threads
        # reach it; locks are taken downstream-to-upstream only, so they cannot cycle.
        with _table_lock(f"{store}/{name}"):
            if name not in self._paths:
                kept = stored_version(self.spark, store, name) if self.reuse else None
                if kept is None or not kept.endswith(f"-{self.tag}"):
                    counts = Observation()
                    kept = write_table(plan().observe(counts, *row_counts(name)), store, name, self.tag)
                    self._counts[name] = counts.get
                self._paths[name] = kept
        return self.spark.read.parquet(self._paths[name])

    # -- slices
    @cached_property
    def raw_catalogo(self) -> DataFrame:
        return self._stored("raw_catalogo",
                            lambda: slices.catalog_slice(self.sources.catalogo_material))

    @cached_property
    def raw_item(self) -> DataFrame:
        return self._stored("raw_item", self._slice_lines)

    def _slice_lines(self) -> DataFrame:
        return slices.item_slice(self.sources.contratacao_item, self.lookup("raw_catalogo"))

    @property
    def _lines(self) -> DataFrame:
        return self.raw_item if self.copy_lines else self._slice_lines()

    @cached_property
    def raw_contratacao(self) -> DataFrame:
        return self._stored("raw_contratacao", lambda: slices.tender_header_slice(
            self.sources.contratacao, self._lines))

    @cached_property
    def raw_fornecedor(self) -> DataFrame:
        return self._stored("raw_fornecedor", lambda: slices.supplier_registry_slice(
            self.sources.fornecedor, self._lines))

    # -- clean layer
    @cached_property
    def stg_fornecedor_documento(self) -> DataFrame:
        return self._stored("stg_fornecedor_documento",
                            lambda: clean.supplier_documents(self._lines))

    @cached_property
    def stg_item(self) -> DataFrame:
        return self._stored("stg_item", lambda: clean.clean_items(self._lines))

    @cached_property
    def price_counts(self) -> DataFrame:
        """Prices of every comparison group and their lines: kept beside the run's tables, for later deliveries."""
        return self._stored("precos_por_grupo", self._count_prices, f"{self.store}-contagens")

    def _count_prices(self) -> DataFrame:
        return clean.price_counts(self.stg_item)

    @cached_property
    def stg_item_valido(self) -> DataFrame:
        return self._stored("stg_item_valido", lambda: clean.valid_items(self.stg_item, counts=self.price_counts))

    @cached_property
    def stg_contratacao(self) -> DataFrame:
        return self._stored("stg_contratacao", lambda: clean.clean_tenders(self.raw_contratacao))

    # -- star
    @cached_property
    def dim_item(self) -> DataFrame:
        return self._stored("dim_item", lambda: star.dim_item(self.raw_catalogo))

    @cached_property
    def dim_fornecedor(self) -> DataFrame:
        return self._stored("dim_fornecedor", lambda: star.dim_supplier(
            self.stg_item_valido, self.stg_fornecedor_documento, self.raw_fornecedor))

    @cached_property
    def dim_orgao(self) -> DataFrame:
        return self._stored("dim_orgao", lambda: star.dim_agency(
            self.stg_item_valido, self.stg_contratacao))

    @cached_property
    def dim_tempo(self) -> DataFrame:
        return self._stored("dim_tempo", lambda: star.dim_time(self.stg_item_valido))

    @cached_property
    def fato_item_compra(self) -> DataFrame:
        return self._stored("fato_item_compra", lambda: star.fact_item_purchase(
            self.stg_item_valido, self.lookup("dim_item"), self.stg_fornecedor_documento,
            self.dim_fornecedor, self.lookup("dim_orgao"), self.stg_contratacao))

    # -- marts
    @cached_property
    def mart_gasto_fornecedor(self) -> DataFrame:
        return self._stored("mart_gasto_fornecedor", lambda: marts.mart_supplier_spend(
            self.fato_item_compra, self.dim_item))

    @cached_property
    def mart_preco_item(self) -> DataFrame:
        return self._stored("mart_preco_item",
                            lambda: marts.mart_item_price(self.fato_item_compra))

    @cached_property
    def mart_economia_item(self) -> DataFrame:
        return self._stored("mart_economia_item", lambda: marts.mart_item_savings(
            self.fato_item_compra, self.dim_item))

    @cached_property
    def mart_resumo_categoria(self) -> DataFrame:
        return self._stored("mart_resumo_categoria", lambda: marts.mart_category_summary(
            self.fato_item_compra, self.dim_item, self.mart_gasto_fornecedor,
            self.mart_economia_item))

    @cached_property
    def qualidade_resumo(self) -> DataFrame:
        return self._stored("qualidade_resumo", lambda: quality.quality_funnel(
            self.raw_item, self.stg_item, self.stg_item_valido))

    def table(self, name: str) -> DataFrame:
        if name not in TABLE_ORDER:
            raise KeyError(f"unknown table {name!r}")
        return getattr(self, name)

    def lookup(self, name: str) -> DataFrame:
        """A table to join larger ones with; see :func:`~spendscope.session.as_lookup`."""
        return as_lookup(self.table(name), self.counts(name)["linhas"]) if self.store else self.table(name)

    def counts(self, name: str) -> dict[str, int]:
        """Rows of a table (``linhas``) and how many of them break each row rule.

        They are counted while the table is written, or in one pass over a table that was there before.
        """
        table = self.table(name)
        if name not in self._counts:
            self._counts[name] = table.agg(*row_counts(name)).first().asDict()
        return self._counts[name]

    def tables(self) -> dict[str, DataFrame]:
        """Every table, built (and, with a store, written) in dependency order."""
        return {name: self.table(name) for name in TABLE_ORDER}

    def write_all(self, parallel: int = PARALLEL_WRITES) -> list[Step]:
        """Write every table and tell how each write went, in the order the writes began.

        After a failure no further write begins.  Spark runs the jobs of several
        threads at once, so up to ``parallel`` independent tables are written side
        by side; with 1 the tables are written strictly in refresh order.
        """
        stopped = threading.Event()

        def write(name: str) -> Step | None:
            if stopped.is_set():
                return None
            start = time.monotonic()
            try:
                rows, error = self.counts(name)["linhas"], None
            except Exception as e:  # whatever stops a write belongs in the run record
                stopped.set()
                rows, error = None, f"{name}: {type(e).__name__}: {e}"
            return Step(name, 0, rows, round(time.monotonic() - start, 3), error is not None, error)

        with ThreadPoolExecutor(max_workers=parallel) as pool:
            steps = [step for step in pool.map(write, TABLE_ORDER) if step]
        return [replace(step, ordem=i) for i, step in enumerate(steps, 1)]


class DeliveryRefresh(Refresh):
    """The tables of ``before`` brought up to date with a delivery of newly published lines.

    The tables equal a full run over the lines of both.  Only the delivery is sliced,
    only lines that it mentions are cleaned again, and only comparison groups that such a
    line is in, or was in, get a new price reference: from stored counts of their prices, to
    which the delivery is added.  Tables go to a ``store`` of their own
    and ``before`` stays as it is, so a repeated update counts no delivery twice.
    """

    def __init__(self, before: Refresh, delivery: DataFrame, store: str, reuse: bool = False, tag: str = "table"):
        lines = before.sources.contratacao_item.unionByName(delivery)
        super().__init__(replace(before.sources, contratacao_item=lines), store=store, reuse=reuse, tag=tag)
        self.before = before
        self.delivery = delivery

    @cached_property
    def raw_catalogo(self) -> DataFrame:
        return self._stored("raw_catalogo", lambda: self.before.raw_catalogo)

    @cached_property
    def _arrived(self) -> DataFrame:
        return slices.item_slice(self.delivery, self.raw_catalogo)

    @cached_property
    def raw_item(self) -> DataFrame:
        return self._stored("raw_item", lambda: self.before.raw_item.unionByName(self._arrived))

    @cached_property
    def stg_item(self) -> DataFrame:
        def plan() -> DataFrame:
            ids = self._arrived.select("id_compra_item").distinct()
            kept = self.before.stg_item.join(ids, "id_compra_item", "left_anti")
            return kept.unionByName(clean.clean_items(self.raw_item.join(ids, "id_compra_item", "left_semi")))
        return self._stored("stg_item", plan)

    def _count_prices(self) -> DataFrame:
        """The earlier counts, less the lines that have changed, plus what has become of them."""
        ids = self._arrived.select("id_compra_item").distinct()
        before, after = (clean.price_counts(lines.join(ids, "id_compra_item", "left_semi")) for lines in (self.before.stg_item, self.stg_item))
        moved = self.before.price_counts.unionByName(before.withColumn("linhas", -F.col("linhas"))).unionByName(after)
        key = [*clean.COMPARISON_GROUP, "valor_unitario"]
        return moved.groupBy(*key).agg(F.sum("linhas").alias("linhas")).where("linhas > 0")

    @cached_property
    def stg_item_valido(self) -> DataFrame:
        def plan() -> DataFrame:
            group = clean.COMPARISON_GROUP
            ids = self._arrived.select("id_compra_item").distinct()
            versions = clean.valid_lines(self.before.stg_item.unionByName(self.stg_item))
            touched = versions.join(ids, "id_compra_item", "left_semi").select(*group).distinct()
            kept = self.before.stg_item_valido.join(touched, group, "left_anti")
            counts = self.price_counts.join(touched, group, "left_semi")
            return kept.unionByName(clean.valid_items(self.stg_item.join(touched, group, "left_semi"), counts=counts))
        return self._stored("stg_item_valido", plan)
