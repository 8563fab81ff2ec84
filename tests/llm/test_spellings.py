import random

import pytest

from playlake.llm import spellings


def distance_one(a, b):
    if a == b:
        return False
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))


def plain_groups(n):
    near = {w: [v for v in n if distance_one(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("how", [{}, {"most": 100, "leaf_words": 1}])
def test_variants_against_all_pairs(spark, how):
    rnd = random.Random(8)
    n = {"": 4, "é": 9, "à la": 1, "zzzz": 5, "ÿes": 2, "yes": 4, "x" * 300: 3, "x" * 301: 6}
    for _ in range(400):  # few letters, so that many words are near and many are anagrams
        n["".join(rnd.choice("eanté") for _ in range(rnd.randint(1, 6)))] = rnd.choice([1, 2, 4, 8, 16, 32])
    rows = [(w, c, "x") for w, c in n.items()] + [(None, 3, "x")]
    got = spellings.group_spellings(spark.createDataFrame(rows, "word string, n long, root string"), **how)
    assert {tuple(r) for r in got.collect()} == plain_groups(n)


def test_repeated_words_are_added_up(spark):
    rows = [("abcde", 2), ("abcde", 3), ("abcdf", 2)]
    got = spellings.group_spellings(spark.createDataFrame(rows, "word string, n int"))
    assert {tuple(r) for r in got.collect()} == {("abcde", None, "abcde", 5, 1, None), ("abcdf", "abcde", "abcde", 2, 1, 5)}
    assert spellings.group_spellings(spark.createDataFrame([], "word string, n int")).count() == 0


def test_word_counts(spark):
    docs = [(1, "Hello, HELLO hello-Éclair 12 a"), (2, None), (3, ""), (4, "Éclair éclair Éclair hello " + "word " * 50_000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert {tuple(r) for r in spellings.count_words(spellings.words_of(frame)).collect()} == {("hello", 4), ("Éclair", 3)}
    assert {tuple(r) for r in spellings.count_words(spellings.words_of(frame), letters=4).collect()} == {("hello", 4), ("Éclair", 3), ("word", 50_000)}
