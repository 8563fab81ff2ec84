"""Spelling variants: words one letter apart, found in a trie of letter counts.

A word is described by how often each letter occurs in it.  Words that differ
by one inserted, deleted or replaced letter have counts that differ by at most
one letter too many and one too few.  The trie arranges words by one count
after the other; a depth-first search goes down with a budget of one surplus
and one deficit, and compares only the words of the leaves it reaches.

The uppermost counts of the trie divide the words over tasks.  Where many words
and searches meet, the trie is divided further down.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.stored import stored

# Letters in the order in which the trie counts them; all others count as one more.
LETTERS = "eaintorslcdumpghbfyvkwzxjq"
WORD = "[A-Za-z\\u00C0-\\u00FF]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FIRST_LEVELS = 3
# What a search has met on its way down: no difference, a letter that the other
# word has once less often, and then also one that it has once more often.
EQUAL, FEWER, SPENT = 0, 1, 2
WORD_ROW = -1  # stands in place of a state in rows that belong to the trie


def words_of(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and ``word``, one row per occurrence; only A-Z are lower-cased.
    A null text has no words."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word")) \
        .withColumn("word", F.translate("word", UPPER, LOWER))


def count_words(occurrences: DataFrame, letters: int = 5, least: int = 3) -> DataFrame:
    """``word`` and ``n``, its number of rows, for words of at least ``letters``
    letters with ``least`` rows or more."""
    return occurrences.filter(F.length("word") >= letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")) \
        .filter(F.col("n") >= least)


# ---------------------------------------------------------------- one part of the trie

def letter_counts(word: str) -> tuple[int, ...]:
    counts = [word.count(letter) for letter in LETTERS]
    return *counts, len(word) - sum(counts)


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = 0
    for x, y in zip(a, b):
        if x != y:
            break
        at += 1
    return a[at + (len(a) == len(b)):] == b[at + 1:]


class Leaf:
    """Words (word, n, counts) at the end of a path of the trie."""

    def __init__(self, words: list[tuple]) -> None:
        self.words = words
        self.sharing: dict[tuple, dict[str, list]] = {}  # words by the letters at one end

    def near(self, word: str) -> list[tuple]:
        """The words one letter from ``word``; that letter leaves either half of it as it is."""
        if len(self.words) < 8:
            return [w for w in self.words if one_letter_apart(word, w[0])]
        half, quarter = len(word) // 2, len(word) // 4
        found = []
        for start, stop, cut in ((0, half, half + quarter), (half - len(word), None, quarter)):
            mates = self.sharing.get((start, stop))
            if mates is None:
                mates = self.sharing[start, stop] = {}
                for w in self.words:
                    mates.setdefault(w[0][start:stop], []).append(w)
            first, last = word[:cut], word[cut:]  # one of these, too, is the same in both
            found += [w for w in mates.get(word[start:stop], ()) if (w[0].startswith(first) or w[0].endswith(last))
                      and one_letter_apart(word, w[0]) and not (start and w[0].startswith(word[:half]))]
        return found


def grow(words: list[tuple], level: int, leaf_words: int) -> Leaf | tuple:
    """The trie from ``level`` on: the next level at which the words' counts
    differ, with a trie for each count, or a leaf where few words are left or
    all their counts are equal."""
    while len(words) > leaf_words and level <= len(LETTERS):
        branches: dict[int, list] = {}
        for word in words:
            branches.setdefault(word[2][level], []).append(word)
        level += 1
        if len(branches) > 1:
            return level - 1, {count: grow(below, level, leaf_words) for count, below in branches.items()}
    return Leaf(words)


def search(node: Leaf | tuple, counts: tuple[int, ...], state: int) -> Iterator[tuple[Leaf, int]]:
    """Leaves that may hold words one letter from those with these ``counts``,
    and the state in which each is reached.

    Two near words reach each other's leaf if no difference is met before it;
    else only the one with more of the first letter in which they differ does.
    """
    while isinstance(node, tuple):
        level, branches = node
        count = counts[level]
        if state < SPENT and (other := branches.get(count - 1 if state == EQUAL else count + 1)) is not None:
            yield from search(other, counts, state + 1)
        node = branches.get(count)
    if node is not None:
        yield node, state


def near_pairs(trie: Leaf | tuple, words: list[tuple[str, int]], state: int) -> Iterator[tuple[str, str, int]]:
    """(word, near word, its n) for all near pairs of ``words`` (word, n) and the
    trie, in both directions.  Anagrams go down the trie together."""
    alike: dict[tuple, list] = {}
    for word in words:
        alike.setdefault(letter_counts(word[0]), []).append(word)
    for counts, together in alike.items():
        for leaf, met in search(trie, counts, state):
            for word, n in together:
                for near, near_n, _ in leaf.near(word):
                    yield word, near, near_n
                    if met != EQUAL:
                        yield near, word, n


# ---------------------------------------------------------------- the trie over all tasks

def next_level(searches: DataFrame, level: int) -> DataFrame:
    """Each search at every branch of the next level that its budget allows."""
    step = F.explode(F.when(F.col("state") == EQUAL, F.array(F.lit(0), F.lit(-1)))
                     .when(F.col("state") == FEWER, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    return searches.withColumn("step", step).withColumn("count", column_count(level) + F.col("step")).filter("count >= 0") \
        .select("word", "n", F.concat("path", F.lit("."), "count").alias("path"), (F.col("state") + F.abs("step")).alias("state"))


def column_count(level: int) -> Column:
    """How often the level's letter occurs in ``word``."""
    if level == len(LETTERS):
        return F.length(F.translate("word", LETTERS, ""))
    return F.length("word") - F.length(F.translate("word", LETTERS[level], ""))


def path_to(level: int) -> Column:
    return F.concat(F.lit(""), *[x for i in range(level) for x in (F.lit("."), column_count(i))])


def near_words(words: DataFrame, most: int = 500_000, leaf_words: int = 8, task_searches: int = 200_000) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of ``words`` (word, n;
    no word twice) that are one letter apart, in both directions.

    A part of the trie that more than ``most`` searches enter is divided by its
    next letter, down to the last one; words that still share it are anagrams.
    A task gets about ``task_searches`` searches, or one part.
    """
    searches = words.select("word", "n", F.lit("").alias("path"), F.lit(EQUAL).alias("state"))
    for level in range(FIRST_LEVELS):
        searches = next_level(searches, level)
    parts, level, total = [], FIRST_LEVELS, 0
    here = words.withColumn("path", path_to(level))
    while True:
        sizes = stored(searches.groupBy("path").agg(F.count(F.lit(1)).alias("searches")), "trie-parts")
        crowded = sizes.filter(F.col("searches") > most).select("path")
        if level > len(LETTERS) or crowded.isEmpty():
            parts.append((here, searches))
            total += sizes.agg(F.sum("searches")).first()[0] or 0
            break
        parts.append((here.join(crowded, "path", "left_anti"), searches.join(crowded, "path", "left_anti")))
        total += sizes.filter(F.col("searches") <= most).agg(F.sum("searches")).first()[0] or 0
        searches = stored(next_level(searches.join(crowded, "path", "left_semi"), level), "searches")
        level += 1
        above = crowded.withColumnRenamed("path", "above")
        here = words.withColumns({"path": path_to(level), "above": path_to(level - 1)}).join(above, "above", "left_semi").drop("above")

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, words, trie = None, [], None
        for batch in batches:
            out = []
            for (at, state), rows in groupby(zip(*(column.to_pylist() for column in batch.columns)), itemgetter(0, 1)):
                rows = [row[2:] for row in rows]
                if at != path:
                    path, words, trie = at, [], None
                if state == WORD_ROW:
                    words += [(word, n, letter_counts(word)) for word, n in rows]
                elif words:
                    trie = trie or grow(words, at.count("."), leaf_words)
                    out += near_pairs(trie, rows, state)
            columns = zip(*out) if out else ([], [], [])
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))],
                                  names=["word", "near", "near_n"])

    out = None
    for here, searches in parts:
        both = searches.select("path", "state", "word", "n").unionByName(here.select("path", F.lit(WORD_ROW).alias("state"), "word", "n"))
        out = both if out is None else out.unionByName(both)
    return out.repartition(1 + total // task_searches, "path").sortWithinPartitions("path", "state") \
        .mapInArrow(find, "word string, near string, near_n long")


def group_spellings(words: DataFrame, factor: int = 2, **options) -> DataFrame:
    """The usual spelling of each of ``words`` (word, n).

    A word's ``form`` is the most frequent word one letter from it (ties: the
    first in code-point order) if that is at least ``factor`` times as frequent,
    else null.  ``root`` is reached by going from form to form, and is the word
    itself if it has none.  Also returns ``n``, ``n_near`` (how many words are
    one letter from it) and ``form_n``.  Rows of one word are added up, null
    words left out; other columns are not kept.  No words give no rows.
    """
    words = stored(words.filter(F.col("word").isNotNull()).groupBy("word").agg(F.sum("n").cast("long").alias("n")), "counts")
    near = near_words(words, **options).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    usual = -F.col("best.order") >= factor * F.col("n")
    forms = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.order")).alias("form_n")), "forms")
    # Counts rise along the forms, so they never lead back; each step doubles the way covered.
    roots, moved = forms.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(further, "root", "left"), "roots")
        moved = not step.filter(F.col("next").isNotNull()).isEmpty()
        roots = step.select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
