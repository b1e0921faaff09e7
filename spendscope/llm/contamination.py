"""Find benchmark passages in training documents with suffix arrays over the documents.

Every task builds suffix arrays over its own stretch of documents (a shard) and
looks up benchmark suffixes by binary search: those that share the whole window
give every occurrence. Suffixes whose first words start no benchmark window
cannot match and are left out of the arrays.

Benchmark items often share a prompt. Windows with the same words are therefore
looked up once, and the items that have them form one *item group*. A document
names groups, not items, so the work does not grow with the number of items that
share a passage times the number of documents that quote it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from spendscope.llm.columns import others
from spendscope.llm.words import ALPHANUMERIC, mix, runs, slices, word_hashes

BLOCK_CHARS = 16 << 20
HEAD = 4
FOUND = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_groups", pa.list_(pa.int64())),
    ("matches", pa.list_(pa.struct([("item", pa.string()), ("item_word", pa.int64()), ("doc_word", pa.int64()), ("n_words", pa.int64())]))),
])


def spread(low: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers low[0], low[0] + 1, ... (count[0] of them), low[1], ... one after the other."""
    return np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)


def _rows(words: np.ndarray, start: np.ndarray, end: np.ndarray, width: int) -> np.ndarray:
    """The first ``width`` words of each suffix as one sortable value; 0 stands for what lies past the end."""
    at = start[:, None] + np.arange(width)
    inside = at < end[:, None]
    grid = np.where(inside, words[np.minimum(at, len(words) - 1)] | np.uint64(1), np.uint64(0))
    return np.ascontiguousarray(grid.astype(">u8")).view(f"V{8 * width}").ravel()


class Benchmark:
    """The distinct windows of all items, where each first stands, and the group of items that have it."""

    def __init__(self, ids: list[str], words: np.ndarray, counts: np.ndarray, window: int) -> None:
        self.ids, self.words, self.window = ids, words, window
        self.origin = np.cumsum(counts) - counts
        windows = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
        item = np.repeat(np.arange(len(ids)), windows)
        start, length = spread(self.origin, windows), np.minimum(counts[item], window)
        name = np.zeros(len(start), np.uint64)
        for n in np.unique(length).tolist():
            of = length == n
            name[of] = mix(runs(words, n)[start[of]] + np.uint64(n))
        _, first, same = np.unique(name, return_index=True, return_inverse=True)
        self.start, self.length, self.item = start[first], length[first], item[first]
        self._group(same, item)
        self.heads = {}
        for n in range(1, HEAD + 1):
            of = np.flatnonzero(np.minimum(self.length, HEAD) == n)
            if len(of):
                grams = runs(words, n)[self.start[of]]
                order = np.argsort(grams)
                self.heads[n] = grams[order], of[order]

    def _group(self, same: np.ndarray, item: np.ndarray) -> None:
        """Number the sets of items that share a window; ``members`` lists the sets' items, sorted by id."""
        self.names, known = np.unique(np.array([*self.ids, ""], object), return_inverse=True)
        window, member = np.divmod(np.unique(same * len(self.names) + known[item]), len(self.names))
        begin = np.flatnonzero(np.diff(window, prepend=-1))
        size = np.diff(np.append(begin, len(window)))
        key = np.add.reduceat(mix(member.astype(np.uint64) + np.uint64(1)), begin) if len(begin) else np.zeros(0, np.uint64)
        _, example, self.group = np.unique(key + size.astype(np.uint64), return_index=True, return_inverse=True)
        self.members = member[spread(begin[example], size[example])]
        self.bounds = np.concatenate([[0], np.cumsum(size[example])])

    def items_of(self, group: int) -> np.ndarray:
        return self.members[self.bounds[group] : self.bounds[group + 1]]

    def needed(self, groups: np.ndarray) -> list[int]:
        """The groups without those whose items are all in the largest one as well."""
        if len(groups) < 2:
            return groups.tolist()
        largest = int(groups[np.argmax(self.bounds[groups + 1] - self.bounds[groups])])
        known = self.items_of(largest)

        def inside(items: np.ndarray) -> bool:
            return bool((known[np.minimum(np.searchsorted(known, items), len(known) - 1)] == items).all())

        return [g for g in groups.tolist() if g == largest or not inside(self.items_of(g))]


class Finder:
    """Looks up benchmark windows in shards of documents."""

    def __init__(self, bench: Benchmark) -> None:
        self.bench = bench
        self.maybe = {n: np.zeros(1 << 20, bool) for n in bench.heads}
        for n, (grams, _) in bench.heads.items():
            self.maybe[n][grams >> np.uint64(44)] = True

    def candidates(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words of the shard that start like a benchmark window, and the windows that start like one of them."""
        begins, windows = np.zeros(len(words), bool), [np.zeros(0, np.int64)]
        for n, (grams, order) in self.bench.heads.items():
            head = runs(words, n)
            at = np.flatnonzero(self.maybe[n][head >> np.uint64(44)])
            at = at[grams[np.minimum(np.searchsorted(grams, head[at]), len(grams) - 1)] == head[at]]
            begins[at] = True
            seen = np.unique(head[at])
            low = np.searchsorted(grams, seen, "left")
            windows.append(order[spread(low, np.searchsorted(grams, seen, "right") - low)])
        return np.flatnonzero(begins), np.concatenate(windows)

    def search(self, texts: pa.Array) -> list[dict]:
        """Per text: its words, those inside windows, the item groups found, and the longest matches."""
        stream, bench, width = word_hashes(texts, ALPHANUMERIC), self.bench, self.bench.window
        out = [{"n_words": n, "n_hit": 0, "item_groups": [], "matches": []} for n in stream.counts.tolist()]
        array, windows = self.candidates(stream.hashes)
        if not len(array):
            return out
        owner = stream.owner()
        keys = _rows(stream.hashes, array, stream.first[1:][owner[array]], width)
        order = np.argsort(keys, kind="stable")
        array, keys = array[order], keys[order]
        lows = _rows(bench.words, bench.start[windows], (bench.start + bench.length)[windows], width)
        low = np.searchsorted(keys, lows, "left")
        highest = np.frombuffer(lows.tobytes(), np.uint8).reshape(len(lows), -1).copy()
        highest[np.arange(8 * width)[None, :] >= 8 * bench.length[windows][:, None]] = 0xFF
        count = np.searchsorted(keys, highest.view(f"V{8 * width}").ravel(), "right") - low
        place, here = np.repeat(windows, count), array[spread(low, count)]
        if not len(here):
            return out
        pairs = np.unique(owner[here] * len(bench.bounds) + bench.group[place])
        doc, group = np.divmod(pairs, len(bench.bounds))
        for some in np.split(np.arange(len(doc)), np.flatnonzero(np.diff(doc)) + 1):
            out[doc[some[0]]]["item_groups"] = bench.needed(group[some])
        # Windows that follow each other in both the item and the document are one match.
        item, shift, doc = bench.item[place], here - bench.start[place], owner[here]
        order = np.lexsort((here, shift, item, doc))
        place, here, item, shift, doc = (x[order] for x in (place, here, item, shift, doc))
        new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (here[1:] != here[:-1] + 1)])
        begin = np.flatnonzero(new)
        length = np.diff(np.append(begin, len(here))) - 1 + bench.length[place[begin]]
        place, here, item, doc = place[begin], here[begin], item[begin], doc[begin]
        longest = np.lexsort((here, -length, item, doc))
        one = np.concatenate([[True], (doc[longest][1:] != doc[longest][:-1]) | (item[longest][1:] != item[longest][:-1])])
        for k in longest[one].tolist():
            out[doc[k]]["matches"].append({"item": bench.ids[item[k]], "item_word": int(bench.start[place[k]] - bench.origin[item[k]]),
                                           "doc_word": int(here[k] - stream.first[doc[k]]), "n_words": int(length[k])})
        order = np.argsort(here, kind="stable")
        here, past, doc = here[order], (here + length)[order], doc[order]
        # Documents follow each other, so matches in earlier ones never reach into later ones.
        reach = np.maximum.accumulate(past)
        fresh = reach - np.maximum(here, np.concatenate([[0], reach[:-1]]))
        for d, n in zip(*(x.tolist() for x in (np.unique(doc), np.add.reduceat(fresh, np.flatnonzero(np.diff(doc, prepend=-1))))), strict=True):
            out[d]["n_hit"] = n
        return out


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, most: int) -> Iterator[tuple[list[str], list[str]]]:
    """The benchmark in blocks of about ``most`` characters."""
    items, texts, size = [], [], 0
    for item, text in benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).where(F.length(text_col) > 0).toLocalIterator():
        items.append("" if item is None else item)
        texts.append(text)
        size += len(text)
        if size >= most:
            yield items, texts
            items, texts, size = [], [], 0
    if items:
        yield items, texts


def index_benchmark(benchmark: DataFrame, window: int = 13, id_col: str = "item_id", text_col: str = "text") -> Benchmark:
    """Read a benchmark's windows, to search several tables for them or to list the items found.

    The driver and every worker hold about 60 bytes per word of it, so a benchmark has to fit there.
    Its texts are read in blocks and only their word hashes are kept.
    """
    ids, words, counts = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for some, texts in _blocks(benchmark, id_col, text_col, BLOCK_CHARS):
        stream = word_hashes(pa.array(texts, pa.string()), ALPHANUMERIC)
        ids += some
        words.append(stream.hashes)
        counts.append(stream.counts)
    return Benchmark(ids, np.concatenate(words), np.concatenate(counts), window)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame | Benchmark, text_col: str = "text", result_col: str = "found") -> DataFrame:
    """Add ``found`` (or ``result_col``) to every document: which benchmark passages it repeats, and where.

    Words are lower-cased (A-Z) runs of ASCII letters, digits and all non-ASCII
    characters. An item counts as repeated if a window of it (13 consecutive words,
    or as many as ``index_benchmark`` was told; all of them, if the item has fewer)
    occurs in the document.

    ``found`` holds ``n_words``, ``n_hit`` (words inside any occurrence),
    ``item_groups`` (numbers of the groups of items repeated; ``repeated_items``
    lists them) and ``matches``: the longest matches, each with its first word in
    the item and the document, and its length. A passage that several items share
    is given for the first of them. Null and empty documents have 0 words. Items
    that are null, empty or without words match nothing; items may repeat. An empty
    benchmark finds nothing. A column of ``docs`` that is called like the result is
    replaced, all others are passed on.
    """
    bench = benchmark if isinstance(benchmark, Benchmark) else index_benchmark(benchmark)
    sent = docs.sparkSession.sparkContext.broadcast(bench)

    @F.arrow_udf(from_arrow_type(FOUND))
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = Finder(sent.value)
        for texts in batches:
            rows = []
            for part in slices([pa.record_batch([texts], ["text"])], "text"):
                rows += finder.search(part.column("text"))
            yield pa.array(rows, FOUND)

    return docs.select(*others(docs, result_col), search(F.col(text_col)).alias(result_col))


def repeated_items(found: DataFrame, bench: Benchmark, groups_col: str = "item_groups") -> DataFrame:
    """The ids (as strings, each once, sorted) behind every combination of item groups in ``found``.

    One row per combination that is not empty: ``item_groups`` and ``items``. Documents
    that quote the same passages share a row.
    """
    group = np.repeat(np.arange(len(bench.bounds) - 1), np.diff(bench.bounds))
    listed = found.sparkSession.createDataFrame(pa.table({"item_group": pa.array(group, pa.int64()), "item": pa.array(bench.names[bench.members], pa.string())}))
    each = found.select(F.col(groups_col).alias("item_groups")).distinct().withColumn("item_group", F.explode("item_groups"))
    return each.join(listed, "item_group").groupBy("item_groups").agg(F.array_sort(F.collect_set("item")).alias("items"))


def contaminated(found: Column) -> Column:
    """Whether benchmark passages make up a twentieth of a document's words or more."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])
