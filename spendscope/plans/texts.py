"""What the free text of tender lines tells: specifications, and the product of lines without a code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.specifications import specification
from spendscope.functions.text import trim_unicode
from spendscope.operators.frequency import most_frequent
from spendscope.operators.price import MIN_GROUP, price_reference
from spendscope.operators.ranking import dense_key
from spendscope.plans.clean import COMPARISON_GROUP, VERSION_COLUMNS, latest_lines
from spendscope.plans.marts import exact_sum, excess_cost
from spendscope.plans.slices import STUDY_YEARS
from spendscope.session import as_lookup, cut_lineage

# Coded lines whose id ends like this are never learned from: proposals for them are checked.
HELD_OUT = "7"


def split_specifications(valid: DataFrame, texts: DataFrame) -> DataFrame:
    """Price reference of each comparison group, split by the specification in the lines' texts.

    ``texts`` holds all editions of the lines' texts; the latest counts, and of several
    published at once the greatest.  Lines without a text or a specification are a group of
    their own (an empty ``especificacao``).  ``grupo_homogeneo`` says whether the group was
    homogeneous before the split.  The saving is NULL with fewer than ``MIN_GROUP`` comparable rows.
    """
    latest = texts.groupBy("id_compra_item").agg(F.max(F.struct("data_inclusao_pncp", "texto")).alias("t"))
    specified = latest.select("id_compra_item", specification(F.col("t.texto")).alias("especificacao"))
    group = [*COMPARISON_GROUP, "especificacao"]
    rows = valid.select("id_compra_item", *COMPARISON_GROUP, "valor_unitario", "quantidade", F.col("preco_homogeneo").alias("grupo_homogeneo")).join(
        specified, "id_compra_item", "left").na.fill("", ["especificacao"])
    priced = price_reference(rows, group, "valor_unitario")
    values = ["compras_comparaveis", "preco_p25", "preco_mediano", "preco_p75", "preco_homogeneo", "grupo_homogeneo"]
    saving = exact_sum(F.when(~F.col("preco_suspeito"), excess_cost("valor_unitario", "preco_p75")))
    return priced.groupBy(*group).agg(F.count("*").alias("compras"), *[F.max(c).alias(c) for c in values], saving.alias("_economia")).select(
        *group, "compras", *values, F.when(F.col("compras_comparaveis") >= MIN_GROUP, F.col("_economia")).alias("economia_conservadora"))


def _words(*texts: Column) -> Column:
    """The different words of some texts, in lower case."""
    joined = F.lower(F.concat_ws(" ", *texts))
    return F.array_distinct(F.filter(F.split(joined, r"[^\p{L}\p{N}]+"), lambda word: word != ""))


def recover_uncoded_lines(lines: DataFrame, catalog: DataFrame, years: Sequence[int] = STUDY_YEARS) -> DataFrame:
    """Propose a standard name for lines whose catalogue code is missing or unknown, from their descriptions.

    A word votes for a name by how much more coded lines have both than chance would have it, in
    standard deviations, so words that happen to stand in a few lines say little.  The name with
    most votes is proposed, and ``confianca`` is its share of them.  A description without a
    telling word gets the most frequent name, with a confidence of 0, and a blank one gets none.

    Coded lines whose id ends in ``HELD_OUT`` get a proposal too (``retida``) and are never
    learned from; see :func:`right_proposals`.
    """
    # Lines and names go by number: there is a row for every word of a line.
    numbered = dense_key(catalog.select("nome_pdm").where("nome_pdm IS NOT NULL").distinct(), "nome_pdm", "nome").withColumn("nome", F.col("nome").cast("int"))
    names = cut_lineage(most_frequent(catalog, ["codigo_item"], "nome_pdm").join(numbered, "nome_pdm").select(F.col("codigo_item").alias("codigo_item_catalogo"), "nome"))
    latest = latest_lines(lines.where(F.col("ano").isin(*years)).select(*VERSION_COLUMNS, "descricao_detalhada"))
    described = latest.select("id_compra_item", "codigo_item_catalogo", _words(F.col("descricao_resumida"), F.col("descricao_detalhada")).alias("palavras"),
                              (trim_unicode(F.concat_ws("", "descricao_resumida", "descricao_detalhada")) != "").alias("descrita"))
    held_out = F.col("nome").isNotNull() & F.col("id_compra_item").endswith(HELD_OUT)
    known = cut_lineage(described.join(as_lookup(names, names.count()), "codigo_item_catalogo", "left").drop("codigo_item_catalogo").withColumns(
        {"retida": held_out, "linha": F.monotonically_increasing_id()}))
    learned = known.where(F.col("nome").isNotNull() & ~F.col("retida")).select("nome", "palavras")
    examples = learned.unionByName(catalog.select("nome_pdm").distinct().join(numbered, "nome_pdm", "left").select("nome", _words(F.col("nome_pdm")).alias("palavras")))

    named = cut_lineage(examples.groupBy("nome").agg(F.count("*").alias("linhas")))
    share = F.col("linhas") / (named.agg(F.sum("linhas")).first()[0] or 1)
    counts = examples.select("nome", F.explode("palavras").alias("palavra")).groupBy("palavra", "nome").agg(F.count("*").alias("n"))
    words = (counts.join(named.select("nome", share.alias("parte")), "nome").groupBy("palavra")
             .agg(F.collect_list(F.struct("nome", "n", "parte")).alias("nomes"), F.sum("n").alias("total")))

    def vote(name: Column) -> Column:
        expected = F.col("total") * name["parte"]
        return F.struct(name["nome"].alias("nome"), ((name["n"] - expected) / F.sqrt(expected + 1)).alias("votos"))

    votes = words.select("palavra", F.filter(F.transform("nomes", vote), lambda v: v["votos"] > 0).alias("votos"))
    asked = known.where(F.col("nome").isNull() | F.col("retida"))
    # All votes for a line meet once, and are added up there.
    scores = (asked.select("linha", F.explode("palavras").alias("palavra")).join(votes, "palavra").select("linha", "votos.nome", "votos.votos").repartition("linha")
              .select("linha", F.inline(F.arrays_zip("nome", "votos"))).groupBy("linha", "nome").agg(F.sum("votos").alias("votos")))
    # The greatest vote wins; of equal ones, the first name.
    best = scores.groupBy("linha").agg(F.min(F.struct((-F.col("votos")).alias("menos_votos"), "nome")).alias("melhor"), F.sum("votos").alias("votos"))
    best = best.select("linha", "melhor.*", "votos").join(numbered, "nome").drop("nome")
    usual = named.agg(F.min(F.struct(-F.col("linhas"), "nome"))["nome"].alias("nome")).join(numbered, "nome", "left").select(F.col("nome_pdm").alias("usual"))
    return asked.join(best, "linha", "left").crossJoin(usual).select(
        "id_compra_item", "retida", F.when(F.col("descrita"), F.coalesce("nome_pdm", "usual")).alias("nome_pdm"),
        F.when(F.col("descrita"), F.coalesce(-F.col("menos_votos") / F.col("votos"), F.lit(0.0))).alias("confianca"))


def right_proposals(proposals: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """How many held-out lines got a proposal (``propostas``), and the share that the catalogue confirms (``certas``)."""
    codes = lines.select("id_compra_item", "codigo_item_catalogo").distinct()
    right = catalog.select(F.col("codigo_item").alias("codigo_item_catalogo"), "nome_pdm").distinct().withColumn("certa", F.lit(True))
    checked = proposals.where(F.col("retida") & F.col("nome_pdm").isNotNull()).join(codes, "id_compra_item").join(right, ["codigo_item_catalogo", "nome_pdm"], "left")
    per_line = checked.groupBy("id_compra_item").agg(F.max(F.coalesce("certa", F.lit(False))).alias("certa"))
    return per_line.agg(F.count("*").alias("propostas"), F.avg(F.col("certa").cast("double")).alias("certas"))
