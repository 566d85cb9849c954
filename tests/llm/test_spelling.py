"""Spelling variants against a comparison of all pairs of words. All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from incidentscope.llm.spelling import letter_runs, near_counts, spelling_variants
from incidentscope.llm.suffix_index import near_words
from incidentscope.session import scratch_path


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i + 1 :] == b[i:] or a[i:] == b[i + 1 :]


def random_words(letters: str, longest: int, n: int) -> list[str]:
    rng = random.Random(n)
    return sorted({"".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(n)})


def test_index_finds_each_pair_once():
    words = random_words("abcé", 7, 900)
    exact = np.array([len(w) // 2 for w in words])
    found = [p for q, w in near_words(words, words, exact) for p in zip(q.tolist(), w.tolist(), strict=True)]
    wanted = {
        (i, j) for i, a in enumerate(words) for j, b in enumerate(words)
        if one_edit(a, b) and b.startswith(a[: len(a) // 2])
    }
    assert len(found) == len(wanted) and set(found) == wanted


def expected(counts: dict[str, int], factor: int = 5):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(n, key=lambda x: (-counts[x], x), default=None) for w, n in near.items()}
    form = {w: b if b and counts[b] >= factor * counts[w] else None for w, b in best.items()}

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def found_variants(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(3)
    counts = {w: 5 ** rng.randint(1, 4) + rng.randint(0, 3) for w in random_words("abc", 9, 500) if len(w) >= 6}
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    rows += [(None,), ("abcab",), *[("cccccc",)] * (4 if "cccccc" not in counts else 0)]
    assert found_variants(spelling_variants(spark.createDataFrame(rows, "word string"))) == expected(counts)


def test_ranges_of_any_size_find_the_same(spark):
    words = Counter({w: 5 + i for i, w in enumerate(random_words("ab", 10, 700)) if len(w) >= 6})
    path = scratch_path(spark, "words")
    spark.createDataFrame(list(words.items()), "word string, n long").write.parquet(path)
    vocabulary = spark.read.parquet(path)
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    wanted = {w: (len(n), max(words[x] for x in n)) for w, n in near.items() if n}
    for size in (20, 10_000):
        found = near_counts(vocabulary, len(words), size).collect()
        assert {r.word: (r.n_near, r.form_n) for r in found} == wanted


def test_chains_lead_to_the_last_form(spark):
    counts = {"aaaaaa": 5, "aaaaab": 25, "aaaabb": 125, "aaabbb": 625, "aabbbb": 3125}
    rows = spark.createDataFrame(list(counts.items()), "word string, n int").selectExpr("explode(array_repeat(word, n)) word")
    assert {r[1] for r in found_variants(spelling_variants(rows)).values()} == {"aabbbb"}


def test_letter_runs_of_odd_texts(spark):
    texts = [None, "", "12 34", "Straße STRASSE É", "a" * 50_000, "short longer-words_here"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = [tuple(r) for r in letter_runs(docs).orderBy("doc_id").collect()]
    assert found == [(3, "straße"), (3, "strasse"), (4, "a" * 50_000), (5, "longer")]


def test_no_words_and_wrong_parameters(spark):
    empty = spark.createDataFrame([], "word string")
    assert spelling_variants(empty).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(empty, factor=1)
