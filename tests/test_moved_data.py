"""What jobs write and send between workers: no more than their results need."""

from __future__ import annotations

import os
import re
import shutil

from spendscope import jobs
from spendscope.plans import texts
from spendscope.sources.tables import read_table


def own_copy(data_dir: str, tmp_path) -> str:
    """A folder that no other test has stored tables of."""
    return shutil.copytree(f"{data_dir}/sf0.001", tmp_path / "sources")


def written_tables(spark, folder: str) -> set[str]:
    return set(os.listdir(jobs.stored_refresh(spark, folder).store.removeprefix("file:")))


def test_a_rule_builds_only_the_tables_it_reads(spark, data_dir, tmp_path):
    folder = str(own_copy(data_dir, tmp_path))
    assert jobs.rule_person_masked(spark, folder).count() == 0
    assert "dim_fornecedor" in written_tables(spark, folder)
    assert not {"fato_item_compra", "mart_gasto_fornecedor", "qualidade_resumo"} & written_tables(spark, folder)


def test_reports_copy_no_source_lines(spark, data_dir, tmp_path):
    folder = str(own_copy(data_dir, tmp_path))
    assert jobs.report_all_pages(spark, folder).count() > 0
    assert "raw_item" not in written_tables(spark, folder)
    assert jobs.item_slice(spark, folder).count() > 0


def test_lines_are_not_sorted_to_look_up_items_and_agencies(spark, data_dir, tmp_path):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        r = jobs.stored_refresh(spark, str(own_copy(data_dir, tmp_path)))
        plan = r._slice_lines()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_votes_for_names_are_added_up_where_a_line_is(spark, data_dir):
    lines, catalog = (read_table(spark, f"{data_dir}/sf0.001", name) for name in ("contratacao_item", "catalogo_material"))
    plan = texts.recover_uncoded_lines(lines, catalog)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\((linha|id_compra_item)#\d+L?, nom", plan)
