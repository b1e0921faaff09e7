"""Remove passages that an earlier document already has, by hashing small units of text.

Texts are cut into units at line ends and sentence ends, so a passage is found
wherever it stands in a line. Long sentences are cut further after words that their own
hashes choose, so that a passage in them is cut in the same places wherever it stands. Units
are normalised and hashed, equal digests are grouped over all documents, and each group keeps
its first occurrence. Repeated units that follow each other form a passage, which is followed
word by word into the units around it; passages long enough are cut out.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.columns import others, unused
from spendscope.llm.storage import stored

PASSAGE_WORDS = 20
# Sentences of more words are cut after about one word in ``PIECE_WORDS``.
LONG_SENTENCE = 24
PIECE_WORDS = 12
_UNIT = re.compile(r"[^\n.!?]*(?:[.!?]+\s*|\n\s*|$)")
_WORD = re.compile(r"\S+")
_EDGES = pa.schema([("digest", pa.int64()), ("before", pa.string()), ("after", pa.string())])
_RESULT = pa.struct([("text", pa.string()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("past", pa.int64()), ("first_in", pa.string())])))])


@lru_cache(1 << 16)
def _ends_piece(word: str) -> bool:
    return zlib.crc32(word.encode()) % PIECE_WORDS == 0


def _word_ends(text: str, start: int, end: int, words: list[str]) -> list[int]:
    """Where each word of a sentence ends in the text."""
    sentence = text[start:end]
    lower = sentence.lower()
    if len(lower) == len(sentence) and lower.strip() == " ".join(words):
        first = start + len(sentence) - len(sentence.lstrip())
        return [first + k + size for k, size in enumerate(itertools.accumulate(map(len, words)))]
    return [word.end() for word in _WORD.finditer(text, start, end)]


def units(text: str, places: bool = True) -> Iterator[tuple[int, int, list[str]]]:
    """Start, end and normalised words of every unit; the units add up to the whole text.

    Without ``places``, starts and ends are those of whole sentences, which takes less time.
    """
    for match in _UNIT.finditer(text):
        start, end = match.span()
        words = match.group().lower().split()
        cuts = [k for k, word in enumerate(words, 1) if _ends_piece(word)] if len(words) > LONG_SENTENCE else []
        if cuts:
            # White space after the sentence belongs to its last piece.
            ends = [*_word_ends(text, start, end, words)[:-1], end] if places else [end] * len(words)
            for first, past in zip([0, *cuts], cuts, strict=False):
                yield start, ends[past - 1], words[first:past]
                start = ends[past - 1] if places else start
            words = words[cuts[-1] :]
        if end > start and (words or not cuts):
            yield start, end, words


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            found = [(k, n, xxhash.xxh3_64_intdigest(" ".join(words)) - (1 << 63))
                     for k, text in enumerate(part.column("text").to_pylist()) if text
                     for n, (_, _, words) in enumerate(units(text, places=False)) if words]
            rows = pa.array([k for k, _, _ in found], pa.int32())
            yield pa.record_batch([pa.array([d for _, _, d in found], pa.int64()), part.column("doc_key").take(rows), part.column("doc").take(rows),
                                   pa.array([n for _, n, _ in found], pa.int32())], ["digest", "doc_key", "doc", "unit"])


def _next_words(found: Iterator[list[str]]) -> list[str]:
    """The words of the next units: enough to reach the end of a sentence that is one unit elsewhere."""
    words: list[str] = []
    for unit in found:
        words += unit
        if len(words) >= LONG_SENTENCE:
            break
    return words


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words next to each wanted unit, in the units before and after it."""
    for batch in batches:
        for at in range(0, len(batch), 1000):
            rows = []
            for row in batch.slice(at, 1000).to_pylist():
                found = [words for _, _, words in units(row["text"], places=False)]
                rows += [{"digest": u["digest"],
                          "before": " ".join(_next_words(words[::-1] for words in (found[k] for k in range(u["unit"] - 1, -1, -1)))[::-1]),
                          "after": " ".join(_next_words(itertools.islice(found, u["unit"] + 1, None)))} for u in row["wanted"]]
            yield pa.RecordBatch.from_pylist(rows, _EDGES)


def _common(mine: list[re.Match], theirs: list[str]) -> int:
    """With how many equal words both begin."""
    return next((k for k, (a, b) in enumerate(zip(mine, theirs, strict=False)) if a.group().lower() != b), min(len(mine), len(theirs)))


def _in_sentence(text: str, at: int) -> bool:
    """Whether a unit that ends at ``at`` is only a part of its sentence."""
    return at > 0 and not text[at - 1].isspace() and text[at - 1] not in ".!?"


def cut(text: str, repeated: dict[int, dict], least: int) -> tuple[str, list[dict]]:
    """The text without passages of ``least`` or more repeated words, and where these were.

    ``repeated`` has the words ``before`` and ``after`` each repeated unit where it is kept.
    """
    removed, kept, at = [], [], 0
    run: tuple[int, int, int, dict, dict] | None = None
    for n, (start, end, words) in enumerate([*units(text), (len(text), len(text), ["end"])]):
        if n in repeated or (run and not words):
            first = run or (start, start, 0, repeated[n], repeated[n])
            run = first[0], end, first[2] + len(words), first[3], repeated.get(n, first[4])
            continue
        if run:
            begin, past, whole, first, last = run
            before, after = first["before"].split(" ")[::-1], last["after"].split(" ")
            left = [*_WORD.finditer(text, max(at, begin - 2 * len(first["before"]) - 1), begin)][::-1]
            right = [*_WORD.finditer(text, past, past + 2 * len(last["after"]) + 1)]
            n_left, n_right = _common(left, before), _common(right, after)
            if whole + n_left + n_right >= least:
                # Sentences stay whole if the passage is long enough without their few words, unless it has a part of them anyway.
                if n_left and (whole < least or n_left >= least or _in_sentence(text, begin)):
                    begin = left[n_left - 1].start()
                if n_right and (whole < least or n_right >= least or _in_sentence(text, past)):
                    past = right[n_right].start() if n_right < len(right) else right[n_right - 1].end()
                if _in_sentence(text, past):
                    past = following.start() if (following := _WORD.search(text, past)) else len(text)
                begin, past = max(at, begin), max(at, past)
                kept.append(text[at:begin])
                at = past
                if past > begin:
                    removed.append({"start": begin, "past": past, "first_in": first["first_in"] or ""})
        run = None
    return "".join([*kept, text[at:]]), removed


def remove_repeated_passages(docs: DataFrame, least_words: int = PASSAGE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace the text by what no earlier document has, and add ``removed``.

    Documents rank by id (nulls first), occurrences in one document by position.
    ``removed`` lists each cut passage: ``start`` and ``past`` in characters of the
    original text, and ``first_in``, the id of a document that keeps its beginning.
    Case and white space don't matter. Passages under ``least_words`` words stay. A
    passage is found by a whole sentence, line or piece of a long sentence in it; parts of those around
    count as well, and are cut if the passage is too short without them or they are as
    long themselves.

    Null texts stay null, texts without repeats stay as they are, and a text that is
    repeated as a whole becomes empty. Rows with equal id and text count as one
    document, so none of them loses text to another. Other columns are passed on, but
    for one called ``removed``.
    """
    key, found_units, result = (unused(docs, f"passage_{x}") for x in ("key", "units", "result"))
    keyed = docs.withColumn(key, F.xxhash64(id_col, text_col))
    read = keyed.select(F.col(key).alias("doc_key"), F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    found = read.mapInArrow(_digests, f"digest long, doc_key long, doc {kind}, unit int")
    place = F.struct("doc", "doc_key", "unit")
    first = stored(found.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"), "repeated-units")
    repeats = found.join(first, "digest").where((F.col("doc_key") != F.col("first.doc_key")) | (F.col("unit") != F.col("first.unit")))
    in_order = Window.partitionBy("doc_key").orderBy("unit")
    edge = ~F.lag("unit").over(in_order).eqNullSafe(F.col("unit") - 1) | ~F.lead("unit").over(in_order).eqNullSafe(F.col("unit") + 1)
    repeats = stored(repeats.select("doc_key", "unit", edge.alias("edge"), "digest", "first.doc").select(
        "doc_key", "unit", "edge", *(F.when(F.col("edge"), F.col(c)).alias(c) for c in ("digest", "doc"))), "unit-repeats")
    # Only the words around the first and the last unit of a passage matter, so they are read for those alone.
    edges = repeats.where("edge").select("digest").distinct()
    wanted = first.join(edges, "digest", "left_semi").groupBy(F.col("first.doc_key").alias("doc_key")).agg(F.collect_list(F.struct("digest", "first.unit")).alias("wanted"))
    known = read.join(wanted, "doc_key").select("text", "wanted").mapInArrow(_edges, "digest long, before string, after string").groupBy("digest").agg(
        F.min(F.struct("before", "after")).alias("k"))
    around = repeats.where("edge").join(known, "digest").select("doc_key", "unit", F.col("doc").cast("string").alias("first_in"), "k.before", "k.after")
    inside = repeats.where("NOT edge").select("doc_key", "unit", *(F.lit(None).cast("string").alias(c) for c in ("first_in", "before", "after")))
    repeats = around.unionByName(inside).groupBy("doc_key").agg(F.collect_set(F.struct("unit", "first_in", "before", "after")).alias(found_units))

    @F.arrow_udf("text string, removed array<struct<start:long,past:long,first_in:string>>")
    def clean(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        out = []
        for text, places in zip(texts, repeated, strict=True):
            text, places = text.as_py(), places.as_py()
            left, removed = cut(text, {p["unit"]: p for p in places}, least_words) if text and places else (text, [])
            out.append({"text": left, "removed": removed})
        return pa.array(out, _RESULT)

    joined = keyed.join(repeats.withColumnRenamed("doc_key", key), key, "left")
    cleaned = joined.withColumn(result, clean(F.col(text_col), F.col(found_units)))
    return cleaned.select(*(F.col(result)["text"].alias(c) if c == text_col else F.col(c) for c in others(docs, "removed")),
                          F.col(result)["removed"].alias("removed"))
