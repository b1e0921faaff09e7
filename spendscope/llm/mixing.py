"""Mix sources by temperature and draw the mixture as permutations of blocks.

Source shares are raised to an exponent and normalised: 1 keeps them, 0 makes all
sources equal. The exponent is bisected until the mixture meets a target. Each
source then has a budget of tokens. Its documents are dealt into blocks, and each
epoch runs through the blocks, and the documents in them, in another random order.
The last epoch ends where the budget does. The blocks that a source is read in are
spread evenly over the whole run, so every stretch of it has the target weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.columns import others
from spendscope.llm.storage import checkpointed, stored

BLOCK_TOKENS = 2_000_000
# Blocks of a source, at least, so that small ones are spread over the run as well.
LEAST_BLOCKS = 500
POINTS = 15
ROUNDS = 6


def temperature(sizes: DataFrame, budget: float, entropy: float | None, repeats: float | None) -> tuple[float, float]:
    """The exponent nearest to 0 or 1 that meets the target, and the sum of the shares raised to it.

    With ``entropy`` (nats) it is the largest exponent whose weights have at least
    that entropy; with ``repeats`` the smallest at which no source is read more
    often than that. Both quantities fall as the exponent grows, so each pass over
    the source table narrows the range to one of ``POINTS`` + 1 parts. A target out
    of reach gives the end of the range that comes closest.
    """
    total = sizes.agg(F.sum("tokens")).first()[0]
    share = F.col("tokens") / F.lit(float(total))
    low, high, norm = 0.0, 1.0, 1.0

    def measure(points: list[float]) -> list[tuple[float, float]]:
        row = sizes.agg(*(x for t in points for x in (
            F.sum(F.pow(share, F.lit(t))), F.sum(F.pow(share, F.lit(t)) * F.log(share)), F.max(F.pow(share, F.lit(t - 1)))))).first()
        out = []
        for k, t in enumerate(points):
            z, slope, most = row[3 * k : 3 * k + 3]
            value = math.log(z) - t * slope / z if entropy is not None else budget / total * most / z
            out.append((z, value))
        return out

    target = entropy if entropy is not None else repeats
    for _ in range(ROUNDS):
        points = [low + (high - low) * k / (POINTS + 1) for k in range(POINTS + 2)]
        above = [k for k, (_, value) in enumerate(measure(points)) if value > target]
        cut = max(above, default=-1)
        low, high = points[max(cut, 0)], points[min(cut + 1, POINTS + 1)]
    chosen = low if entropy is not None else high
    return chosen, measure([chosen])[0][0] if total else norm


def mix_sources(docs: DataFrame, budget: float | None = None, entropy: float | None = None, repeats: float | None = 1.25, seed: int = 1,
                source_col: str = "source", text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Draw documents so that sources have tempered weights; one row per draw.

    Give ``entropy`` or, if that is None, ``repeats``. ``budget`` is the number of
    tokens (runs of non-space characters) to draw, by default as many as there are.
    Adds ``n_tokens``, ``weight`` (of the source), ``epoch`` (of the source, from 0),
    ``block_order`` (0 to 1) and ``doc_order``: sorted by the last two, the rows are the
    training order, of which every stretch has about the weights of the whole.
    Columns of ``docs`` with these names are replaced.

    A null source is a source of its own. Null texts and texts without tokens are
    not drawn. Repeated rows are drawn as separate documents. Per source the draw
    exceeds its budget by less than one document. No source is gathered in one
    task: only the block in which a budget ends is cut document by document.
    """
    names = others(docs, "n_tokens", "weight", "epoch", "block_order", "doc_order")
    docs = docs.select(F.struct(*names).alias("row"), F.xxhash64(source_col).alias("source_key"), F.xxhash64(F.col(id_col), F.length(text_col)).alias("doc_key"),
                       F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0)).cast("long").alias("n_tokens")).where("n_tokens > 0")
    sizes = checkpointed(docs.groupBy("source_key").agg(F.sum("n_tokens").alias("tokens")))
    total = sizes.agg(F.sum("tokens")).first()[0]
    if not total:
        total = 1
        exponent, norm = 1.0, 1.0
    else:
        exponent, norm = temperature(sizes, budget or total, entropy, repeats)
    weight = F.pow(F.col("tokens") / F.lit(float(total)), F.lit(exponent)) / F.lit(norm)
    plan = stored(sizes.select(
        "source_key", weight.alias("weight"), F.floor(weight * F.lit(float(budget or total)) / F.col("tokens")).cast("int").alias("full"),
        (weight * F.lit(float(budget or total)) % F.col("tokens")).alias("rest"), F.greatest(F.lit(LEAST_BLOCKS), F.ceil(F.col("tokens") / BLOCK_TOKENS)).alias("blocks")), "source-plan")

    def order(*of: str) -> Column:
        return F.xxhash64(F.lit(seed), *of)

    dealt = docs.join(plan, "source_key").withColumn("block", F.pmod(order("doc_key"), F.col("blocks")))
    sums = dealt.groupBy("source_key", "block", "full", "rest").agg(F.sum("n_tokens").alias("block_tokens"))
    before = F.sum("block_tokens").over(Window.partitionBy("source_key").orderBy(order("full", "block"), "block")) - F.col("block_tokens")
    cuts = sums.withColumn("before", before).select(
        "source_key", "block", "full", F.greatest(F.lit(0.0), F.col("rest") - F.col("before")).alias("room"), "block_tokens")
    # Every reading of a block has a place in its source's run: the readings in order, evenly spaced, each moved at random within its space.
    readings = cuts.withColumn("epoch", F.explode(F.filter(F.sequence(F.lit(0), "full"), lambda e: (e < F.col("full")) | (F.col("room") > 0))))
    run = Window.partitionBy("source_key")
    moved = F.pmod(order("source_key", "epoch", "block"), F.lit(1 << 20)) / (1 << 20)
    place = (F.row_number().over(run.orderBy("epoch", order("epoch", "block"), "block")) - 1 + moved) / F.count("*").over(run)
    cuts = stored(readings.withColumn("place", place).groupBy("source_key", "block", "room", "block_tokens").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("epoch", "place"))), lambda x: x["place"]).alias("places")), "source-blocks")
    dealt = dealt.join(cuts, ["source_key", "block"])
    whole = dealt.where("room = 0 or room >= block_tokens").withColumn("drawn", F.col("full") + (F.col("room") > 0).cast("int"))
    running = F.sum("n_tokens").over(Window.partitionBy("source_key", "block").orderBy(order("full", "doc_key"), "doc_key")
                                     .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n_tokens")
    partly = dealt.where("room > 0 and room < block_tokens").withColumn("drawn", F.col("full") + (running < F.col("room")).cast("int"))
    return (whole.unionByName(partly).where("drawn > 0").select("*", F.posexplode(F.slice("places", F.lit(1), F.col("drawn"))).alias("epoch", "block_order"))
            .select("row.*", "n_tokens", "weight", "epoch", "block_order", order("epoch", "doc_key").alias("doc_order")))
