"""Similarity join of documents on the Jaccard overlap of their word n-grams.

All n-grams have one global order (that of their hashes), and the order is cut
into fragments.

1. *Candidates.* Two linked documents differ in few n-grams. Cut into more
   fragments than that, they agree on all n-grams of at least one fragment. So
   documents that share a fragment's content are candidates, and no others.
2. *Overlaps.* Within a group of candidates, each fragment of the order gives a
   partial overlap per pair; the partial overlaps are summed and tested.

Documents with equal n-gram sets count as one node throughout, so copies are
never paired with each other. Groups of candidates of any size are dealt out as
pairs of bounded blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.graph import connected_components
from spendscope.llm.storage import stored
from spendscope.llm.words import NON_SPACE, mix, runs, slices, word_hashes

FREQUENT_BITS = 44
BLOCK_DOCS = 1500
BLOCK_NGRAMS = 400_000
FRAGMENT_NGRAMS = 4096
SMALL_BROADCAST_ROWS = 2_000_000
FREQUENT_NGRAMS = 200_000
FREQUENT_IN_STRETCH = 2
_SALT = np.uint64(0x9E3779B97F4A7C15)


def ngram_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text in global order, one after the other, and each text's number of them.

    A text with fewer than ``words`` words has its whole word sequence as its
    only n-gram; a null text or one without words has none.
    """
    stream = word_hashes(texts, NON_SPACE)
    counts, first = stream.counts, stream.first
    sizes = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    ends = np.cumsum(sizes)
    values = np.zeros(sizes.sum(), np.uint64)
    grams = runs(stream.hashes, words)
    whole = np.arange(len(grams)) + words <= np.repeat(first[1:], counts)[: len(grams)]
    values[np.repeat(counts >= words, sizes)] = grams[whole]
    short = np.flatnonzero((counts > 0) & (counts < words))
    sequence = np.zeros(len(short), np.uint64)
    for k in range(words - 1):
        more = counts[short] > k
        sequence[more] = sequence[more] * np.uint64(0x2545F4914F6CDD1D) + stream.hashes[first[short[more]] + k]
    values[ends[short] - 1] = mix(sequence + counts[short].astype(np.uint64) * _SALT)
    for end, n in zip(ends.tolist(), sizes.tolist(), strict=True):
        values[end - n : end].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[(ends - sizes)[sizes > 0]] = True
    before = np.concatenate([[0], np.cumsum(new)])
    return values[new], before[ends] - before[ends - sizes]


def set_names(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit name of each text's n-gram set (0 for an empty set)."""
    names = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        starts = (np.cumsum(sizes) - sizes)[full]
        names[full] = mix(np.add.reduceat(mix(values + _SALT), starts) + sizes[full].astype(np.uint64))
    return names.view(np.int64)


class Cuts:
    """How finely the n-gram order is cut for sets of each size.

    Sizes fall into bands. A pair of linked sets meets in the band of the larger
    one; a set also takes part in the next band if it can link into it.
    """

    def __init__(self, percent: int) -> None:
        self.percent, edges = percent, [1]
        while edges[-1] < 1 << 40:
            edges.append(max(edges[-1] + 1, -(-edges[-1] * max(150, -(-10_100 // percent)) // 100)))
        self.edges = np.array(edges)
        # Some fragments stay empty, so there are a few more than needed.
        self.fragments = np.minimum(self.differences(self.edges[1:] - 1, np.arange(len(self.edges) - 1)) * 108 // 100 + 3, 1 << 19)

    def differences(self, size: np.ndarray, band: np.ndarray) -> np.ndarray:
        """The most n-grams in which a set of ``size`` can differ from a linked set, if the larger one is in ``band``."""
        largest = np.minimum(size * 100 // self.percent, self.edges[np.minimum(band + 1, len(self.edges) - 1)] - 1)
        return (size + largest) * (100 - self.percent) // (100 + self.percent)

    def keys(self, values: np.ndarray, sizes: np.ndarray, names: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(key, set name) pairs such that linked sets share a key.

        ``frequent`` flags n-grams that are left out at first: linked sets differ
        no more without them, and sets that only share a common passage get no
        common key. A set with too few fragments left is also keyed with all its
        n-grams, and if these fill too few fragments as well, by each of them.
        """
        found = []
        owners = np.repeat(np.arange(len(sizes)), sizes)
        band = np.searchsorted(self.edges, sizes, "right") - 1
        for step in (0, 1):
            at = band + step
            differences = self.differences(sizes, at)
            chosen = (differences > 0) & ((sizes * 100 >= self.percent * self.edges[at]) | (step == 0))
            cut = self.fragments[np.minimum(at, len(self.fragments) - 1)].astype(np.uint64)
            for level, taken in enumerate((~frequent, np.ones(len(values), bool))):
                taken = taken & chosen[owners]
                if not taken.any():
                    chosen = chosen & (sizes > 0)
                    continue
                value, owner = values[taken], owners[taken]
                salt = mix(at.astype(np.uint64) * np.uint64(4) + np.uint64(level + 1))
                fragment = (value >> np.uint64(28)) * cut[owner] >> np.uint64(36)
                start = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (fragment[1:] != fragment[:-1])]))
                content = np.add.reduceat(mix(value + _SALT), start)
                found.append((mix(content ^ mix(fragment[start] + salt[owner[start]])), names[owner[start]]))
                chosen = chosen & (np.bincount(owner[start], minlength=len(sizes)) <= differences)
            single = chosen[owners]
            if single.any():
                found.append((mix(values[single] ^ mix(at.astype(np.uint64) + _SALT)[owners[single]]), names[owners[single]]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([k for k, _ in found]).view(np.int64), np.concatenate([n for _, n in found])


class Members:
    """Fast membership test for a bounded set of n-grams, given by their first ``FREQUENT_BITS`` bits."""

    def __init__(self, grams: np.ndarray) -> None:
        self.grams = np.sort(grams)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.grams >> np.uint64(FREQUENT_BITS - 22)] = True

    def flag(self, values: np.ndarray) -> np.ndarray:
        values = values >> np.uint64(64 - FREQUENT_BITS)
        flags = self.maybe[values >> np.uint64(FREQUENT_BITS - 22)]
        if flags.any():
            at = np.flatnonzero(flags)
            place = np.minimum(np.searchsorted(self.grams, values[at]), len(self.grams) - 1)
            flags[at] = self.grams[place] == values[at]
        return flags


def frequent_ngrams(docs: DataFrame, words: int) -> np.ndarray:
    """N-grams that recur within several stretches of the documents, at most ``FREQUENT_NGRAMS`` of them.

    They only steer which candidates are looked at; links do not depend on them.
    So the first ``FREQUENT_BITS`` bits stand for an n-gram here.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            grams, seen = np.unique(ngram_sets(part.column("text"), words)[0] >> np.uint64(64 - FREQUENT_BITS), return_counts=True)
            often = seen >= FREQUENT_IN_STRETCH
            yield pa.record_batch([pa.array(grams[often].view(np.int64)), pa.array(seen[often])], ["gram", "seen"])

    counted = (docs.select("text").mapInArrow(count, "gram long, seen long").groupBy("gram")
               .agg(F.sum("seen").alias("seen"), F.count("*").alias("stretches")).where("stretches > 1"))
    top = counted.orderBy(F.desc("seen"), "gram").limit(FREQUENT_NGRAMS).select("gram").toPandas()
    return top["gram"].to_numpy(np.int64).view(np.uint64)


def _with_sets(docs: DataFrame, text_col: str, words: int) -> DataFrame:
    """The text's own 64-bit key, the size of its n-gram set and the set's name."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            values, sizes = ngram_sets(part.column("text"), words)
            yield pa.record_batch([part.column("id"), part.column("text_key"), pa.array(sizes), pa.array(set_names(values, sizes))],
                                  ["id", "text_key", "n_shingles", "node"])

    read = docs.select(F.col("id"), F.xxhash64("text").alias("text_key"), F.col("text"))
    return read.mapInArrow(measure, f"id {docs.schema['id'].dataType.simpleString()}, text_key long, n_shingles long, node long")


def _candidate_pairs(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges (u, v) that connect all sets sharing a key: each set with the smallest of its key."""

    frequent = docs.sparkSession.sparkContext.broadcast(frequent_ngrams(docs, words))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts, common = Cuts(percent), Members(frequent.value)
        for part in slices(batches, "text"):
            values, sizes = ngram_sets(part.column("text"), words)
            key, node = cuts.keys(values, sizes, set_names(values, sizes), common.flag(values))
            yield pa.record_batch([pa.array(key), pa.array(node)], ["key", "u"])

    keys = docs.select("text").mapInArrow(emit, "key long, u long")
    return keys.withColumn("v", F.min("u").over(Window.partitionBy("key"))).where("u <> v").select("u", "v")


def _in_blocks(members: DataFrame) -> DataFrame:
    """Add how many ``blocks`` each member's group is dealt over."""
    size = members.groupBy("family").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_NGRAMS)).cast("int").alias("blocks"))
    return members.join(size, "family")


def _tasks(members: DataFrame, shares: int) -> DataFrame:
    """Deal each group's members to tasks such that every pair meets and no task is large.

    A group of one block is one share of a task with other small groups. A
    larger group's members each go to the tasks of all pairs of blocks that hold
    their own block.
    """
    block = F.pmod(F.xxhash64("key", F.lit(1)), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (members.withColumn("block", block).withColumn("other", other)
            .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(shares))).otherwise(
                F.xxhash64("family", F.least("block", "other"), F.greatest("block", "other"))))
            .withColumn("across", F.col("block") != F.col("other")))


def link_family(names: np.ndarray, copies: np.ndarray, block: np.ndarray, sets: list[np.ndarray], percent: int,
                across: bool) -> tuple[np.ndarray, np.ndarray]:
    """Each member's smallest linked-up name and its number of linked documents.

    With ``across``, only pairs from different blocks count.
    """
    sizes = np.array([len(s) for s in sets])
    grams, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = seen > 1
    place = np.cumsum(shared) - 1
    kept = shared[column]
    row, column = row[kept], place[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for lo in range(0, int(shared.sum()), FRAGMENT_NGRAMS):
        a, b = np.searchsorted(column, (lo, lo + FRAGMENT_NGRAMS))
        fragment = np.zeros((len(sets), FRAGMENT_NGRAMS), np.float32)
        fragment[row[a:b], column[a:b] - lo] = 1
        overlap += fragment @ fragment.T
    # overlap / (a + b - overlap) >= percent / 100, in whole numbers
    linked = overlap.astype(np.int64) * (100 + percent) >= percent * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(linked, False)
    if across:
        linked &= block[:, None] != block[None, :]
    found = linked @ copies
    lowest = names.copy()
    while True:
        lower = np.minimum(lowest, np.where(linked, lowest[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == lowest).all():
            return lowest, found
        lowest = lower


def _links(tasks: DataFrame, words: int, percent: int) -> DataFrame:
    """(u, v, n_links): every set, the smallest set it reaches within a task, and its links found there."""

    def compare(group: pa.Table) -> pa.Table:
        values, sizes = ngram_sets(group["text"].combine_chunks(), words)
        members = group.drop_columns(["text"]).to_pandas()
        members["node"], members["grams"] = set_names(values, sizes), np.split(values, np.cumsum(sizes)[:-1])
        out = []
        for _, family in members.groupby("family"):
            names = family["node"].to_numpy()
            lowest, found = link_family(names, family["copies"].to_numpy(), family["block"].to_numpy(), family["grams"].tolist(), percent,
                                        bool(family["across"].iloc[0]))
            out.append(pd.DataFrame({"u": names, "v": lowest, "n_links": found}))
        return pa.Table.from_pandas(pd.concat(out), preserve_index=False)

    # Texts take less room than their n-grams, so these are made where they are compared. Rows may repeat.
    return (tasks.select("task", "family", "key", "copies", "block", "across", "text").repartition("task")
            .dropDuplicates(["task", "family", "key"]).groupBy("task").applyInArrow(compare, "u long, v long, n_links long"))


def _if_small(rows: DataFrame) -> DataFrame:
    """Send ``rows`` to all workers if they are few, so that the texts they are joined with stay where they are."""
    return F.broadcast(rows) if rows.count() <= SMALL_BROADCAST_ROWS else rows


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose word n-gram sets have a Jaccard similarity of ``percent`` / 100 or more.

    Words are lower-cased (A-Z) runs of non-space characters. Returns one row per
    row of ``docs``: the id column, ``n_shingles`` (size of the set),
    ``component_id`` (the smallest id reachable over links, itself included),
    ``n_links`` (how many other documents it is linked with, copies included),
    ``text_key`` (a hash of the text) and ``is_first`` (whether the row has the
    smallest id of its component and, among rows with that id, the smallest key).

    Null texts and texts without words have an empty set, no links and their own
    id as component. A text shorter than ``words`` is one n-gram. Rows with equal
    text link with each other, also if they share an id; null ids are ignored in
    ``component_id`` unless a component has no other. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = stored(_with_sets(docs, "text", words), "ngram-sets")
    families = connected_components(_candidate_pairs(docs, words, percent))
    members = families.select("node", F.col("component").alias("family")).unionByName(
        families.select(F.col("component").alias("node"), F.col("component").alias("family")).distinct())
    copies = sets.where("node <> 0").groupBy("node").agg(
        F.count("*").alias("copies"), F.max("n_shingles").alias("n_shingles"), F.min(F.struct("text_key", "id")).alias("one"))
    members = stored(_in_blocks(stored(members.join(copies, "node"), "ngram-members")), "ngram-families")
    shares = 1 + (members.where("blocks = 1").agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK_NGRAMS
    wanted = _if_small(members.select(F.col("one.text_key").alias("key"), F.col("one.id").alias("of"), "family", "copies", "blocks"))
    texts = docs.join(wanted, (F.xxhash64("text") == F.col("key")) & F.col("id").eqNullSafe(F.col("of")))
    found = stored(_links(_tasks(texts, shares), words, percent), "ngram-links")
    reached = connected_components(found.select("u", "v"))
    counts = found.groupBy(F.col("u").alias("node")).agg(F.sum("n_links").alias("others"))
    placed = (sets.join(reached, "node", "left").join(counts, "node", "left")
              .join(copies.select("node", "copies"), "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    rank = F.struct(F.col("id").isNull().alias("unknown"), "id", "text_key")
    smallest = placed.where("node <> 0").groupBy("component").agg(F.min(rank).alias("first"))
    return placed.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.coalesce("first.id", "id").alias("component_id"),
        (F.coalesce("others", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        "text_key", (F.col("first").isNull() | rank.eqNullSafe(F.col("first"))).alias("is_first"))


def first_of_similar(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of documents that ``join_similar`` connects: that with the smallest id.

    Texts without words are in no group and stay. Rows that repeat both id and text
    are one document, of which one row stays. All columns are passed on.
    """
    found = join_similar(docs, words, percent, id_col, text_col)
    rows = found.groupBy(F.col(id_col).alias("of"), F.col("text_key").alias("key")).agg(F.max("is_first").alias("stays"), F.count("*").alias("n_rows"))
    # Most documents are there once and stay. Only the others are looked up, and only rows that are there more than once have to meet each other.
    others = _if_small(stored(rows.where("NOT stays OR n_rows > 1").select("of", "key", "stays"), "similar-or-repeated"))
    same = docs[id_col].eqNullSafe(F.col("of")) & (F.xxhash64(docs[text_col]) == F.col("key"))
    repeated = docs.join(others.where("stays"), same, "left_semi").dropDuplicates([id_col, text_col])
    return docs.join(others, same, "left_anti").unionByName(repeated)
