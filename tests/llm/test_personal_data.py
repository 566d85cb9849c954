"""Personal data in made-up texts: all names, addresses and numbers are invented for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentscope.llm.boosting import fit_trees
from incidentscope.llm.personal_data import PLACES, SPANS, _read_texts, find_personal_data, labelled_numbers, passes_luhn, strict_spans
from incidentscope.llm.texts import append_columns


def n_digits(text: str) -> int:
    return sum(c.isdigit() for c in text)


# The plain patterns, without the measures that keep long runs linear.
PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda s: 12 <= n_digits(s) <= 19 and passes_luhn("".join(re.findall("[0-9]", s)))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= n_digits(s) <= 15),
}


def plain_spans(text: str):
    found = [(m.start(), i, k, m.end()) for i, (k, (p, ok)) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if ok(m[0])]
    return [(k, start, end) for start, _, k, end in sorted(found)]


def card(rng: random.Random) -> str:
    body = "4" + "".join(rng.choices("0123456789", k=14))
    return next(body + d for d in "0123456789" if passes_luhn(body + d))


def phone(rng: random.Random) -> str:
    return f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(0, 9999):04d}"


def test_strict_spans_equal_the_plain_patterns():
    rng = random.Random(4)
    pieces = ["a", "b.c", "@", "..", ".", "+", "+1", "(", ")", " ", "-", "7", "255", "256", "0012", "x@y.z", "1.2.3.4", "%", "é"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert strict_spans(text) == plain_spans(text), text
    for _ in range(2000):
        text = rng.choice(["", " ", "1"]) + card(rng) + rng.choice(["", " 12", "-3", "."]) + phone(rng)
        assert strict_spans(text) == plain_spans(text), text


@pytest.mark.parametrize("unit", ["1", "a", "1 ", "1.", "@", "+", "a@", "+1", "(1) "])
def test_very_long_runs_take_linear_time(unit):
    assert len(strict_spans(unit * 300_000)) <= 100_000


def test_trees_learn_a_rule_of_two_features():
    rows = np.random.default_rng(1).integers(0, 10, (4000, 3)).astype(float)
    truth = ((rows[:, 0] > 5) ^ (rows[:, 1] > 3)).astype(float)
    trees = fit_trees(rows[:3000], truth[:3000])
    assert ((trees.scores(rows[3000:]) > 0.5) == (truth[3000:] > 0)).mean() > 0.99


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    words = "call me at home or pay with this order from the old town".split()

    def say() -> str:
        return " ".join(rng.choices(words, k=8))

    plain = [f"{say()} {rng.choice([card, phone])(rng)} {say()}" for _ in range(900)]
    plain += [f"{say()} version {rng.randint(1, 9)}.{rng.randint(0, 99)}, item {rng.randint(10**7, 10**9)} {say()}" for _ in range(300)]
    return plain, [(say() + " ", phone(rng), card(rng), " " + say()) for _ in range(100)]


def test_numbers_side_by_side_are_found(spark, texts):
    plain, joined = texts
    odd = [None, "", "9" * 100_000, "1 " * 3000]
    rows = [*plain, *[f"{a}{p} {c}{z}" for a, p, c, z in joined], *odd]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(rows)], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert len(found) == len(rows)
    assert all([tuple(s) for s in found[i].base_spans] == plain_spans(t or "") for i, t in enumerate(rows) if len(t or "") < 9000)
    assert all(set(r.base_spans) <= set(r.spans) for r in found.values())
    caught = [
        [tuple(s) for s in found[len(plain) + i].spans] == [
            ("phone", len(a), len(a) + len(p)), ("card", len(a) + len(p) + 1, len(a) + len(p) + 1 + len(c))
        ]
        for i, (a, p, c, _) in enumerate(joined)
    ]
    assert np.mean(caught) >= 0.9
    added = sum(len(found[i].spans) > len(found[i].base_spans) for i in range(len(plain)))
    assert added <= 0.01 * len(plain)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "call 12345678"), (2, None)], "doc_id long, text string")
    assert [r.spans for r in find_personal_data(docs).collect()] == [[], []]
    assert find_personal_data(docs.where("doc_id > 5")).collect() == []


def test_every_span_is_learnt_from(spark):
    made_up = [f"call +1 (212) 555-{i:04d} now" for i in range(5000)] + ["order 12345678 came"] * 3
    docs = spark.createDataFrame([(t,) for t in made_up], "text string")
    fields = [T.StructField("base_spans", SPANS), T.StructField("number_places", PLACES)]
    numbers = labelled_numbers(append_columns(docs, "text", fields, lambda: _read_texts).drop("text"))
    counts = {r.kind: (r.rows, r.n) for r in numbers.groupBy("kind").agg(F.count("*").alias("rows"), F.sum("n").alias("n")).collect()}
    assert counts == {"phone": (5000, 5000), "": (1, 3)}
    assert numbers.where("beside.kind = kind and beside.inner != inner").count() == 5000
