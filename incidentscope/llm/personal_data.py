"""Finds e-mail addresses, IP addresses, card and phone numbers in whole texts.

Strict patterns find the plain cases. They miss numbers that stand next to others ("+1 (212)
555-0100 4111111111111111" is too long for either kind) and unusual spellings. So every run of
digit groups also proposes all its stretches of neighbouring groups, overlapping ones included,
and boosted trees judge each by its format and its surroundings.

The trees learn from all that the strict patterns found, with its surroundings. Spans are also put
side by side and respelt, so that the missed cases are learnt too. The least score for each kind is
set on held out surroundings, so that nearly all that passes is right.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentscope.llm.boosting import Trees, bin_edges, grow_trees, to_part
from incidentscope.llm.texts import append_columns
from incidentscope.session import scratch_path, stored

KINDS = ("email", "ip", "card", "phone")
SURROUNDING = 24
FEATURES = 24
WORDS = 100_000
PART_ROWS = 100_000
NEAR_ROWS = 1000
STEPS = 10_000
PRECISION = 0.99
NEVER = 2.0

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits is only tried from its first digit on, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBERS = re.compile(r"(?<![0-9])[0-9](?:[ ().+/-]{0,3}[0-9]){6,}+")
_GROUP = re.compile(r"[0-9]+")
_WORD = re.compile(r"[^\W\d_]+")

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
]))
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_PLACE = ("at", "low", "high", "text")
_PLACES = pa.list_(pa.struct([*((n, pa.int64()) for n in _PLACE[:3]), ("text", pa.string())]))
PLACES = T.ArrayType(T.StructType([*(T.StructField(n, T.LongType()) for n in _PLACE[:3]), T.StructField("text", T.StringType())]))

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_GROUP.findall(text))


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _emails(text: str) -> Iterator[Span]:
    floor = 0
    for found in _DOMAIN.finditer(text):
        start = found.start()
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            yield "email", start, found.end()
            floor = found.end()


def strict_spans(text: str) -> list[Span]:
    """What the strict patterns find, by start and then in the order of ``KINDS``.

    Spans of one kind never overlap. IP parts are at most 255, cards have 12 to 19 digits with a
    right check digit, and phone numbers begin with + and have 9 to 15 digits. A match that breaks
    these rules is dropped whole.
    """
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if _is_ip(m[0])]
    for m in _CARD.finditer(text):
        if 12 <= len(m[0]) <= 37 and 12 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def proposals(text: str, low: int, high: int) -> Iterator[Span]:
    """Every stretch of neighbouring digit groups from ``low`` to ``high`` that could be an IP address,
    a card or a phone number."""
    groups = [m.span() for m in _GROUP.finditer(text, low, high)]
    for first, (start, _) in enumerate(groups):
        size = 0
        for number, (opens, end) in enumerate(groups[first : first + 19]):
            size += end - opens
            if size > 19:
                break
            if number == 3 and size <= 12:
                yield "ip", start, end
            if size >= 12:
                yield "card", start, end
            if 7 <= size <= 15:
                before = text[max(0, start - 2) : start]
                yield "phone", start - (2 if before == "+(" else before[-1:] in ("+", "(")), end


def _beside(text: str) -> int:
    """What the character next to a span is: nothing or space, a letter, a digit or something else."""
    return 0 if not text or text.isspace() else 1 if text.isalpha() else 2 if text.isdigit() else 3


def describe(text: str, span: Span, words: dict[str, float]) -> list[float]:
    """Numbers on a span's format and on what stands around it."""
    kind, start, end = span
    inner = text[start:end]
    groups = _GROUP.findall(inner)
    digits = "".join(groups)
    between = _GROUP.sub("", inner)
    before, after = text[max(0, start - SURROUNDING) : start], text[end : end + SURROUNDING]
    last, following = _WORD.findall(before)[-1:], _WORD.findall(after)[:1]
    sizes = [len(g) for g in groups]
    return [
        KINDS.index(kind), len(digits), len(groups), sizes[0], sizes[-1], max(sizes), min(sizes), int(digits[0]),
        passes_luhn(digits), inner[0] == "+", inner[0] == "(", between.count("."), between.count("-"), between.count(" "),
        between.count("(") - between.count(")"), between.count("+"), max(map(int, groups)) <= 255,
        _beside(before[-1:]), _beside(after[:1]), before.rstrip(" ")[-1:].isdigit(), before.rstrip(" ()")[-1:] in ("+", "."),
        after.lstrip(" -(")[:1].isdigit(), after[:1] == "." and after[1:2].isdigit(),
        round(sum(words.get(w.lower(), 0.0) for w in (*last, *following)), 1),
    ]


@dataclass(frozen=True)
class SpanModel:
    """Trees, what neighbouring words tell, and the least score for each kind."""

    trees: Trees
    words: dict[str, float]
    least: dict[str, float]

    def more_spans(self, text: str, low: int, high: int, taken: list[Span]) -> list[Span]:
        """Proposed spans that pass, best first, none of them overlapping another or one of ``taken``."""
        proposed = list(proposals(text, low, high))
        if not proposed:
            return []
        scores = self.trees.scores(np.array([describe(text, s, self.words) for s in proposed], float))
        taken, added = list(taken), []
        for i in np.argsort(-scores, kind="stable"):
            kind, start, end = proposed[i]
            if scores[i] >= self.least[kind] and all(end <= s or e <= start for _, s, e in taken):
                taken.append(proposed[i])
                added.append(proposed[i])
        return added


def _respelt(kind: str, text: str, draw: int) -> str:
    """A number as others write it: a phone number without its country, a card in groups of four."""
    if kind == "phone" and "(" in text[2:]:
        return text[text.index("(") :]
    if kind == "card":
        digits = _digits(text)
        return (".", " ", "-", "  ")[draw % 4].join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return text


Lesson = tuple[str, int, int, list[Span]]


def _lessons(kind: str, before: str, inner: str, after: str, beside: dict, draw: int) -> Iterator[Lesson]:
    """Texts, where their numbers begin and end, and the spans to be found in them, from one number.

    A span stands alone as found, is respelt, and is followed by the span ``beside``. A card number also
    gets a wrong check digit, which makes it a plain number. An empty kind marks plain numbers.
    """
    low = len(before)

    def alone(kind: str, inner: str) -> Lesson:
        end = low + len(inner)
        return before + inner + after, low, end, [(kind, low, end)] if kind else []

    yield alone(kind, inner)
    if kind:
        yield alone(kind, _respelt(kind, inner, draw))
        text = f"{before}{inner} {beside['inner']}"
        held = [(kind, low, low + len(inner)), (beside["kind"], low + len(inner) + 1, len(text))]
        yield text + beside["after"], low, len(text), held
    if kind == "card":
        yield alone("", inner[:-1] + str((int(inner[-1]) + 1 + draw % 9) % 10))


def _teach(numbers: DataFrame, schema: str, read: Callable[[Lesson], Iterator[tuple]]) -> DataFrame:
    """What ``read`` returns for all lessons of ``numbers``, with the sum of their ``n`` and whether they are held out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for r in batch.to_pylist():
                for lesson in _lessons(r["kind"], r["before"], r["inner"], r["after"], r["beside"], r["draw"]):
                    for row in read(lesson):
                        found[(*row, r["draw"] % 3 == 0)] += r["n"]
            columns = list(zip(*((*row, n) for row, n in found.items()), strict=True))
            if columns:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = [c.split()[0] for c in schema.split(", ")] + ["held_out", "n"]
    spread = numbers.repartition(numbers.sparkSession.sparkContext.defaultParallelism)
    rows = spread.mapInArrow(run, f"{schema}, held_out boolean, n long")
    return rows.groupBy(*names[:-1]).agg(F.sum("n").alias("n"))


def _word_weights(numbers: DataFrame) -> dict[str, float]:
    """How much more often a word stands next to a span than next to other numbers, as a logarithm.

    Words that make up less than a ``WORDS``-th of all tell nothing, so that their number is bounded.
    """

    def read(lesson: Lesson) -> Iterator[tuple]:
        return ((w.lower(), bool(lesson[3])) for w in _WORD.findall(lesson[0]))

    near, other = (F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0)) for c in (F.col("near"), ~F.col("near")))
    counts = stored(_teach(numbers, "word string, near boolean", read).groupBy("word").agg(near.alias("near"), other.alias("other")), "near-words")
    sums = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) + 1 for c in ("near", "other"))).first()
    common = counts.where(F.col("near") + F.col("other") >= max(20, sum(sums) // WORDS)).collect()
    return {r.word: float(np.log((r.near + 5) / sums[0]) - np.log((r.other + 5) / sums[1])) for r in common}


def _table(rows: Iterable[Row]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, truth and number of examples."""
    held = [(r.features, r.truth, r.n) for r in rows]
    return (
        np.array([h[0] for h in held], float).reshape(len(held), FEATURES),
        np.array([h[1] for h in held], float),
        np.array([h[2] for h in held], float),
    )


def _least_scores(examples: DataFrame, trees: Trees, precision: float) -> dict[str, float]:
    """The least score for each kind at which ``precision`` of all higher ones are right."""

    def count(rows: Iterable[Row]) -> Iterator[np.ndarray]:
        features, truth, n = _table(rows)
        key = features[:, 0].astype(int) * (STEPS + 1) + (trees.scores(features) * STEPS).astype(int)
        yield np.array([np.bincount(key, w, len(KINDS) * (STEPS + 1)) for w in (n * truth, n)])

    right, number = examples.rdd.mapPartitions(count).reduce(np.add).reshape(2, len(KINDS), STEPS + 1)[..., ::-1]
    least = {}
    for kind, own, of in zip(KINDS, right, number, strict=True):
        good = np.flatnonzero((own.cumsum() >= precision * of.cumsum()) & (own > 0))
        least[kind] = max(0.5, (STEPS - good[-1]) / STEPS) if own[good].sum() >= 10 else NEVER
    return least


def fit_spans(numbers: DataFrame, precision: float = PRECISION) -> SpanModel | None:
    """Train on all ``numbers``, a table from :func:`labelled_numbers`.

    None if it has no spans. A kind without enough right proposals among the held out third is never
    added. Equal examples are counted; only sums over them reach the driver.
    """
    if numbers.where("kind != ''").isEmpty():
        return None
    words = _word_weights(numbers)

    def read(lesson: Lesson) -> Iterator[tuple]:
        text, low, high, held = lesson
        return ((tuple(map(float, describe(text, s, words))), s in held) for s in proposals(text, low, high))

    examples = stored(_teach(numbers, "features array<double>, truth boolean", read), "span-examples")
    training = examples.where("not held_out")
    if training.where("truth").isEmpty():
        return None
    values = training.select("n", F.posexplode("features")).groupBy("pos", "col").agg(F.sum("n").alias("n")).toPandas()
    edges = [bin_edges(v["col"].to_numpy(), v["n"].to_numpy(float)) for _, v in values.groupby("pos")]
    spread = training.repartition(1 + training.count() // PART_ROWS)
    parts = spread.rdd.mapPartitions(lambda rows: [to_part(*_table(rows), edges)]).persist(StorageLevel.MEMORY_AND_DISK)
    trees = grow_trees(lambda f: parts.map(f).reduce(np.add), edges)
    parts.unpersist()
    return SpanModel(trees, words, _least_scores(examples.where("held_out"), trees, precision))


def _place(text: str, start: int, end: int) -> dict:
    """A run of numbers with its surroundings: where they begin, and where in them the run lies."""
    at = max(0, start - SURROUNDING - 2)
    return {"at": at, "low": start - at, "high": end - at, "text": text[at : end + SURROUNDING]}


def _read_texts(texts: pa.Array) -> list[pa.Array]:
    """The strict spans of each text, and its runs of digit groups with their surroundings."""
    spans, places = [], []
    for text in texts.to_pylist():
        text = text or ""
        spans.append(_records(strict_spans(text)))
        places.append([_place(text, *m.span()) for m in _NUMBERS.finditer(text)])
    return [pa.array(spans, _SPANS), pa.array(places, _PLACES)]


def labelled_numbers(read: DataFrame) -> DataFrame:
    """Every strict span that stands alone in a run of numbers, and every run without any, with what is around them.

    Equal ones are counted in ``n``. ``beside`` is another of them, and ``draw`` a number that looks random.
    Runs of more than 15 digits without a strict span are left out, as they may hold several.
    """
    runs = read.select("base_spans", F.explode("number_places").alias("place")).select("base_spans", "place.*")
    start, end = F.col("at") + F.col("low"), F.col("at") + F.col("high")
    inside = F.filter("base_spans", lambda s: (s["end"] > start) & (s["start"] < end))
    runs = runs.withColumn("inside", inside).where(
        (F.size("inside") == 1) | ((F.size("inside") == 0) & (F.length(F.regexp_replace("text", "[^0-9]", "")) <= 15))
    )
    span = F.try_element_at("inside", F.lit(1))
    low = F.greatest(F.coalesce(span["start"] - F.col("at"), "low"), F.lit(0)).cast("int")
    high = F.coalesce(span["end"] - F.col("at"), "high").cast("int")
    text, parts = F.col("text"), ["kind", "before", "inner", "after"]
    numbers = runs.select(
        F.coalesce(span["kind"], F.lit("")).alias("kind"),
        text.substr(F.lit(1), low).alias("before"),
        text.substr(low + 1, high - low).alias("inner"),
        text.substr(high + 1, F.length("text")).alias("after"),
    )
    numbers = stored(numbers.groupBy(*parts).agg(F.count("*").alias("n")), "numbers")
    draw = F.xxhash64(*parts)
    groups = 1 + numbers.count() // NEAR_ROWS
    near = Window.partitionBy(F.col("kind") == "", F.pmod(draw, F.lit(groups))).orderBy("draw", *parts)
    own = F.struct("kind", "inner", "after")
    beside = F.coalesce(F.lead(own).over(near), F.first(own).over(near))
    return stored(numbers.withColumn("draw", F.abs(F.shiftright(draw, 8))).withColumn("beside", beside), "labelled-numbers")


def _add_spans(model: SpanModel | None, base: list[dict], places: list[dict]) -> list[dict]:
    spans = [(s["kind"], s["start"], s["end"]) for s in base]
    for place in places if model else ():
        at, end = place["at"], place["at"] + place["high"]
        near = [(k, s - at, e - at) for k, s, e in spans if e > at and s < end]
        found = model.more_spans(place["text"], place["low"], place["high"], near)
        spans += [(k, s + at, e + at) for k, s, e in found]
    return _records(in_order(spans))


def _records(spans: list[Span]) -> list[dict]:
    return [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans]


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``base_spans`` and ``spans``, arrays of (``kind``, ``start``, ``end``).

    Places count characters from 0, ends are exclusive. ``base_spans`` are those of the strict
    patterns; ``spans`` also holds those that the trees add, which overlap no other. A null text
    counts as empty. Without any strict span in the table there is nothing to learn from, and both
    columns are equal. Input columns named like new ones are replaced. Repeated rows are kept.
    """
    fields = [T.StructField("base_spans", SPANS), T.StructField("number_places", PLACES)]
    path = scratch_path(docs.sparkSession, "number-places")
    append_columns(docs, text, fields, lambda: _read_texts).drop(text, "spans").write.parquet(path)
    read = docs.sparkSession.read.parquet(path)
    model = fit_spans(labelled_numbers(read))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, places = batch.columns
            pairs = zip(kept[-1].to_pylist(), places.to_pylist(), strict=True)
            yield pa.RecordBatch.from_arrays([*kept, pa.array([_add_spans(model, *p) for p in pairs], _SPANS)], schema.names)

    schema = T.StructType([*read.drop("number_places").schema.fields, T.StructField("spans", SPANS)])
    return read.mapInArrow(add, schema)
