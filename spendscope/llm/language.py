"""Language identification by cross-parsing against a suffix automaton per language.

A word is parsed into the longest pieces that occur in a language's sample
text, read off the automaton. A language that the text is written in needs few,
long pieces; a foreign one needs many short ones. The language that needs the
fewest pieces per character wins.

Words are parsed with their boundaries, so pieces never span two words. That
makes a word's parse independent of its neighbours: each distinct word is parsed
once per task, and whole texts of any length are read at the speed of a lookup.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 200
SAMPLE_SHARES = 16
SAMPLE_ROW_CHARS = 20_000
EXCERPTS = 10
SAMPLE_CHARS = 40_000
CACHED_WORDS = 200_000
UNDETERMINED = "und"
_WORD = re.compile(r"[^\W\d_]+")
_RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64())])


class SuffixAutomaton:
    """Accepts every substring of the words it was built from."""

    def __init__(self, words: list[str]) -> None:
        self.steps: list[dict[str, int]] = [{}]
        link, length = [-1], [0]

        def copy_state(of: int, size: int) -> int:
            self.steps.append(dict(self.steps[of]))
            link.append(link[of])
            length.append(size)
            return len(length) - 1

        def redirect(state: int, char: str, old: int, new: int) -> None:
            while state >= 0 and self.steps[state].get(char) == old:
                self.steps[state][char] = new
                state = link[state]

        for word in words:
            last = 0
            for char in word:
                known = self.steps[last].get(char)
                if known is not None:
                    if length[known] != length[last] + 1:
                        split = copy_state(known, length[last] + 1)
                        link[known] = split
                        redirect(last, char, known, split)
                        known = split
                    last = known
                    continue
                self.steps.append({})
                length.append(length[last] + 1)
                link.append(0)
                new, state = len(length) - 1, last
                while state >= 0 and char not in self.steps[state]:
                    self.steps[state][char] = new
                    state = link[state]
                if state >= 0:
                    known = self.steps[state][char]
                    if length[known] != length[state] + 1:
                        split = copy_state(known, length[state] + 1)
                        link[known] = split
                        redirect(state, char, known, split)
                        known = split
                    link[new] = known
                last = new

    def pieces(self, word: str) -> int:
        """Number of longest matches that ``word`` falls into; a character never seen is a piece of its own."""
        count, state = 0, 0
        for char in word:
            after = self.steps[state].get(char)
            if after is None:
                count += 1
                after = self.steps[0].get(char, 0)
                if not after:
                    count += state != 0
                    state = 0
                    continue
                count -= state == 0
            state = after
        return count + (state != 0)


class Parser:
    """Scores texts against one automaton per language."""

    def __init__(self, samples: dict[str, list[str]]) -> None:
        self.languages = sorted(samples)
        self.automata = [SuffixAutomaton([f" {w} " for w in samples[lang]]) for lang in self.languages]
        self.known: dict[str, tuple[int, ...]] = {}

    def parse(self, word: str) -> tuple[int, ...]:
        found = self.known.get(word)
        if found is None:
            found = tuple(a.pieces(f" {word} ") for a in self.automata)
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            if len(word) <= 64:
                self.known[word] = found
        return found

    def language(self, text: str | None) -> tuple[str, float]:
        """The language with the fewest pieces and its share of the evidence; ties go to the first by name."""
        words = Counter(_WORD.findall(text.lower())) if text else None
        if not self.languages or not words or not any(char.isalpha() for word in words for char in word):
            return UNDETERMINED, 0.0
        totals, chars = [0] * len(self.languages), 0
        for word, n in words.items():
            chars += n * (len(word) + 1)
            for k, pieces in enumerate(self.parse(word)):
                totals[k] += n * pieces
        rates = [t / chars for t in totals]
        best = min(range(len(rates)), key=rates.__getitem__)
        return self.languages[best], 1 / sum(math.exp(min(700.0, (r - rates[best]) * -20)) for r in rates)


def _excerpts(text: Column) -> Column:
    """A text of up to ``SAMPLE_ROW_CHARS`` characters as it is, of a longer one as many from places all over it."""
    size = SAMPLE_ROW_CHARS // EXCERPTS
    parts = (F.substring(text, (F.length(text) - size) * k / (EXCERPTS - 1) + 1, F.lit(size)) for k in range(EXCERPTS))
    # The words at both ends may be cut; in scripts without spaces there is nothing to drop.
    whole = (F.regexp_replace(part, r"^\S{0,40}\s|\s\S{0,40}$", " ") for part in parts)
    return F.when(F.length(text) <= SAMPLE_ROW_CHARS, text).otherwise(F.concat_ws(" ", *whole))


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, list[str]]:
    """Each language's sample words, most frequent first.

    The sample is up to ``SAMPLE_ROWS`` texts per language, the same ones on every
    run, and of their distinct words as many as fit ``SAMPLE_CHARS`` characters.
    Texts of any length are drawn; of one over ``SAMPLE_ROW_CHARS`` characters,
    excerpts of that length in total are read. Rows without text or language are
    left out.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where(
        F.col("lang").isNotNull() & (F.length("text") > 0))
    drawn = rows.select("lang", F.xxhash64("text").alias("draw")).distinct()
    # First within shares of each language, so that no task gets all rows of a common one.
    for keys in (("lang", F.pmod("draw", F.lit(SAMPLE_SHARES))), ("lang",)):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("draw"))
        drawn = drawn.withColumn("place", place).where(F.col("place") <= SAMPLE_ROWS).select("lang", "draw")
    texts = (rows.withColumn("draw", F.xxhash64("text")).join(F.broadcast(drawn), ["lang", "draw"])
             .select("lang", "draw", _excerpts(F.col("text")).alias("text")).dropDuplicates(["lang", "draw"]))
    words: dict[str, Counter] = {}
    for lang, text in texts.select("lang", "text").toLocalIterator():
        words.setdefault(lang, Counter()).update(_WORD.findall(text.lower()))
    samples = {}
    for lang, seen in words.items():
        room, samples[lang] = SAMPLE_CHARS, []
        for word, _ in sorted(seen.items(), key=lambda x: (-x[1], x[0])):
            room -= len(word) + 2
            if room < 0:
                break
            samples[lang].append(word)
    return {lang: found for lang, found in samples.items() if found}


def language_of(text: Column, samples: dict[str, list[str]]) -> Column:
    """``lang`` and ``score`` (0 to 1) of each whole text.

    The score compares the winner with the others: near 1 if they need far more
    pieces, 1 / n if all n languages do equally well. A null text, one without
    letters, and any text when nothing was learned is ``und`` with score 0.
    """

    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = Parser(samples)
        for texts in batches:
            found = [parser.language(t.as_py()) for t in texts]
            yield pa.array([{"lang": lang, "score": score} for lang, score in found], _RESULT)

    return identify.asNondeterministic()(text)  # else a filter on the result would work it out a second time
