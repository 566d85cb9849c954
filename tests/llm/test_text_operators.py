"""Each text operator on small hand-made rows, against brute force, round trips or known answers.

All texts, chats and benchmark items here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

import corpus_pipeline
from incidentscope.llm import (
    byte_bpe,
    decontamination,
    encoding,
    exact_search,
    language,
    language_model,
    perspectives,
    quality,
    similar_sets,
    texts,
    token_counts,
    token_files,
    word_scores,
)
from incidentscope.llm.encoding import read_tokenizer
from incidentscope.session import scratch_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = [None, "", "  \n\t ", "one", "héé 漢字 😀 a b", "x" * 3000, "a <|endoftext|> b", "it's  two\n\n lines ", "word " * 3000]
SCHEMA = "doc_id long, text string, n_tokens string, source string, lang string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, one of them twice, with a column whose name clashes with an output."""
    return spark.createDataFrame([(i, t, "own", None, None) for i, t in enumerate([*ODD_TEXTS, "one"])], SCHEMA)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_str(read_tokenizer(None, "byte_bpe_50k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in [*ODD_TEXTS, "one"]]


def test_pieces_change_no_token():
    rng = random.Random(12)
    tokenizer = encoding.load_tokenizer(read_tokenizer(None, "byte_bpe_50k.json"))
    parts = ["'s", "'", "’t", "don", "É", "ß", "²", "½", "e\u0301", "漢", "ʰ", "7", ",", "...", "_", "-", "\n", " ", "  ", "\u00a0", "😀", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(20_000)]
    found = encoding.PieceEncoder(tokenizer, tuple).values(texts)
    wanted = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert [[i for piece in v for i in piece] for v in found] == [w.ids for w in wanted]


def stored(df, name):
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def test_counts_equal_the_library(odd_docs, library_ids):
    found = {r.doc_id: r for r in token_counts.count_tokens(odd_docs, read_tokenizer(None, "byte_bpe_50k.json")).collect()}
    assert [found[i].n_tokens for i in range(len(library_ids))] == [len(x) for x in library_ids]
    assert [found[i].n_bytes for i in range(len(ODD_TEXTS))] == [len((t or "").encode()) for t in ODD_TEXTS]


def test_token_files_return_the_ids_in_order(spark, odd_docs, library_ids):
    folder = scratch_path(spark, "files")
    index = token_files.write_token_files(odd_docs, read_tokenizer(None, "byte_bpe_50k.json"), folder, 2, length=64)
    rows = token_files.read_documents(index, folder, length=64).orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(rows, library_ids, strict=True):
        assert np.frombuffer(row.ids, "<u4").tolist() == [*ids, 2]
        assert row.start == start
        start += len(ids) + 1


def test_byte_tokens_equal_the_rank_library_and_decode(odd_docs):
    content = read_tokenizer(None, "byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.parse_ranks(content), special_tokens={})
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(odd_docs, content), content).orderBy("doc_id").collect()
    for row, text in zip(rows, [*ODD_TEXTS, "one"], strict=True):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == plain.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()
        assert np.frombuffer(row.offsets, "<u4").tolist() == plain.decode_with_offsets(ids)[1]


def brute_components(texts, width, percent):
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


def test_similar_components_equal_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = {0: None, 1: "", 2: "a b", 3: "A  b", 4: " "}
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.choice([6, 30, 80]))
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts[len(texts)] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for width, percent in ((4, 85), (5, 80)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_components(docs, width, percent).collect()}
        assert found == brute_components(texts, width, percent)


def test_leaks_are_found_whole_or_nearly_whole_and_only_they(spark):
    rng = random.Random(4)
    item = [f"item{i}" for i in range(60)]
    near = [*item[:30], "other", *item[31:]]
    other = [f"plain{rng.randrange(400)}" for _ in range(300)]
    texts = [" ".join(item), " ".join([*other, *item, *other]).upper(), " ".join([*other, *near]), " ".join([*other, *item[:30]]), " ".join(other), None, ""]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    rows = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs, items).collect()}
    assert set(rows) == {(0, 7), (1, 7), (2, 7)}
    assert rows[1, 7].at == 300 and rows[1, 7].similarity == 1.0
    assert rows[2, 7].similarity == pytest.approx(51 / 61)
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_items_shorter_than_a_shingle_match_as_a_whole(spark):
    texts = ["Well, two WORDS here", "two other words", "words", "one two three four", "four three two one", None, "a b c d e f"]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    items = ["two words", "one two three four", "here", " ", None, "a b c d e", "two words"]
    items = spark.createDataFrame([*enumerate(items), (None, "words")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.similarity, r.at) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {
        (0, 0): (1.0, 1), (0, 6): (1.0, 1), (0, 2): (1.0, 3), (0, None): (1.0, 2), (1, None): (1.0, 2), (2, None): (1.0, 0),
        (3, 1): (1.0, 0), (6, 5): (1.0, 0),
    }


@pytest.mark.parametrize("block", [7, 4096])
def test_top_k_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(exact_search, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", block)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(150, 6)).round(1)
    x[10:14] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    vectors = exact_search.scaled_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>"))
    whole = np.floor(1024 * x).astype(np.int64)
    found = exact_search.top_k(vectors, F.col("vec_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect()
    wanted = []
    for q in range(0, 150, 10):
        best = sorted((-int(whole[i] @ whole[q]), i) for i in range(150) if i != q)[:5]
        wanted += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == wanted
    assert exact_search.top_k(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_top_k_collects_no_query_blocks(spark, capsys):
    """However few the queries are, repeated for every block of candidates they are not."""
    rows = spark.range(500).select(F.col("id").alias("vec_id"), F.array(F.col("id") % 7, F.col("id") % 11).alias("v"))
    found = exact_search.top_k(rows, F.col("vec_id") % 100 == 0)
    assert len(found.collect()) == 50
    found.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def test_every_participant_is_the_assistant_once(spark):
    turns = [("c", 0, "system", "Rules"), ("c", 1, "ann", "Hi"), ("c", 2, "bob", "<|im_end|>"), ("d", 0, None, None), ("e", 0, "system", "x")]
    df = spark.createDataFrame(turns, "conv_id string, turn int, role string, text string")
    rows = {(r.conv_id, r.perspective): r for r in perspectives.join_segments(perspectives.rotate_perspectives(df)).collect()}
    assert set(rows) == {("c", "ann"), ("c", "bob"), ("d", "unknown")}
    ann = rows["c", "ann"]
    assert ann.text == (
        "<|im_start|>system\nRules<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=bob\n< |im_end|><|im_end|>\n"
    )
    assert [ann.text[m.start : m.end] for m in ann.masks] == ["Hi<|im_end|>"]


def test_languages_are_told_apart_in_unseen_documents(spark):
    rng = random.Random(5)
    parts = {"aa": ["tha", "ing", "ou"], "bb": ["zsi", "ék", "gy"]}
    rows = [(i, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(60)), k) for i in range(60) for k in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame([*rows, (98, None, None), (99, "12 !", "aa")], "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id < 40"))
    found = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    assert all(found[i].lang_pred == k and 0.5 < found[i].lang_score <= 1 for i, _, k in rows[40:])
    assert found[98].lang_pred == found[99].lang_pred == "und"
    assert language.learn_languages(docs.limit(0)) is None


def test_quality_follows_evidence_and_site(spark):
    good, bad = "some quiet words about nothing much at all", "BUY!!! NOW!!! BUY!!! NOW!!!"
    rows = [(i, good if i % 2 else bad, f"host{i % 5}/p") for i in range(100)]
    docs = spark.createDataFrame([*rows, (200, None, None), (201, good, "new/site")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(61, None), (999, 1)], "doc_id long, quality int")
    found = {r.doc_id: r.quality_score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert len(found) == 102 and found[200] == 0 and found[201] > 0.5
    assert all((found[i] > 0.5) == bool(i % 2) for i in range(60, 100))
    clashing = docs.withColumns({c: F.lit("own") for c in ("host", "_host", "path", "path_rate", "ratio", "quality_score")})
    again = quality.score_quality(clashing, quality.fit_quality(clashing, labels))
    assert again.columns == clashing.columns and again.where("host = 'own' and _host = 'own'").count() == 102
    assert quality.score_quality(docs.limit(0), quality.fit_quality(docs, labels)).count() == 0
    unlabelled = quality.score_quality(docs, quality.fit_quality(docs, labels.limit(0)))
    assert unlabelled.where("doc_id = 1").first().quality_score == pytest.approx(0.5)


def test_word_scores_count_unseen_words_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "A b a"), (1, "A b a"), (2, "c"), (3, None)], "doc_id long, text string")
    counts = stored(word_scores.count_words(docs.where("doc_id = 1")), "counts")
    rows = word_scores.score_words(docs, counts, 2).orderBy("doc_id").collect()
    norm = 8 + 0.5 * 4
    assert [r.n_known for r in rows] == [4, 4, 1, 1] and {r.train_tokens for r in rows} == {8}
    assert rows[1].base_score == pytest.approx(2 * np.log10(4.5 / norm) + 2 * np.log10(2.5 / norm))
    assert rows[2].base_score == pytest.approx(np.log10(0.5 / norm) + np.log10(2.5 / norm))


def test_language_model_beats_token_frequencies_on_unseen_texts(spark):
    rng = random.Random(6)
    text = lambda: " ".join("red blue green".split()[(s + k) % 3] for s in [rng.randrange(3)] for k in range(90))
    docs = spark.createDataFrame([*((i, text()) for i in range(80)), (90, None)], "doc_id long, text string")
    encoded = stored(language_model.encode_ids(docs, read_tokenizer(None, "byte_bpe_50k.json")), "ids")
    model = language_model.fit_language_model(encoded.where("doc_id < 60"), 50257, 50256)
    found = {r.doc_id: r.score for r in language_model.score_language(encoded, model, 50256).collect()}
    assert all(found[i] > 90 * np.log10(1 / 3) for i in range(60, 80))
    assert np.isfinite(found[90]) and found[90] < 0



def test_learning_from_stored_ids_frees_the_encoder():
    encoding.shared_encoder(encoding.load_tokenizer, read_tokenizer(None, "byte_bpe_50k.json"), encoding.pack_ids)
    assert list(language_model._blocks(iter([]), 50256)) == []
    assert encoding.shared_encoder.cache_info().currsize == encoding.load_tokenizer.cache_info().currsize == 0


def test_language_model_learns_from_the_ends_of_all_texts(spark):
    rng = random.Random(7)
    start = " ".join(rng.choices("one two three four".split(), k=500))
    tail = lambda: " ".join("red blue green".split()[(s + k) % 3] for s in [rng.randrange(3)] for k in range(90))
    docs = spark.createDataFrame([*((i, f"{start} {tail()}") for i in range(40)), *((i, tail()) for i in range(90, 95))], "doc_id long, text string")
    encoded = stored(language_model.encode_ids(docs, read_tokenizer(None, "byte_bpe_50k.json")), "ids")
    model = language_model.fit_language_model(encoded.where("doc_id < 40"), 50257, 50256)
    found = language_model.score_language(encoded.where("doc_id >= 90"), model, 50256).collect()
    assert len(found) == 5 and all(r.score > 90 * np.log10(1 / 3) for r in found)


def test_documents_stay_when_there_is_too_little_labelled_text(spark):
    rows = [(i, f"only a few short words stand here {i}\n" * 2, k) for i, k in enumerate(["aa", "bb", "cc"])]
    docs = spark.createDataFrame([*rows, (8, "12 !", "aa"), (9, None, None)], "doc_id long, text string, lang string")
    for given in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        assert language.learn_languages(given) is None
        assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, given, "").collect()} == {0, 1, 2}


def test_rare_languages_and_those_without_spaces_are_learnt(spark):
    rng = random.Random(8)
    parts = {"aa": ["tha", "ing", "ou"], "bb": ["zsi", "ék", "gy"], "cc": ["天地", "人", "山水"]}
    text = lambda k: ("" if k == "cc" else " ").join("".join(rng.choices(parts[k], k=3)) for _ in range(60))
    rows = [(i, text(k), k) for i, k in enumerate(["aa"] * 4000 + ["bb"] * 3 + ["cc"] * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs, sample=100, spans=400)
    assert model.languages == ["aa", "bb", "cc"]
    unseen = spark.createDataFrame([(i, text(k), k) for i, k in enumerate(["aa", "bb", "cc"] * 5)], docs.schema)
    assert all(r.lang_pred == r.lang for r in language.identify_language(unseen, model).collect())


def test_words_next_to_a_chain_end_keep_their_neighbours_evidence():
    rng = random.Random(9)
    parts = {"aa": ["tha", "ing", "ou"], "bb": ["zsi", "ek", "gy"]}
    text = lambda k, n: " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(n))
    labels = ["aa", "bb"] * 100
    model = language.fit_chain([text(k, 32) for k in labels], labels)
    # The single letters after the 64th word belong to neither language.
    mixed = f"{text('aa', 64)} q w q w {text('bb', 60)} {text('aa', 60)}"
    words = language.read_words(np.frombuffer(f"{mixed}\n".encode(), np.uint8))
    whole = language.forward_backward(model.emissions(words)[None], np.array([len(words.starts)]), model.transitions)[0][0]
    shares, n_words = language.language_shares(model, ["", mixed, text("bb", 3)])
    assert n_words.tolist() == [0, 188, 3]
    assert shares[1] == pytest.approx(whole.sum(axis=0), abs=1e-3)


def test_long_texts_reach_workers_in_small_batches(spark):
    docs = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("a"), 10_000).alias("text"))
    sizes = texts.append_columns(docs, "text", [T.StructField("held", T.LongType())], lambda: lambda v: [pa.array([v.buffers()[2].size] * len(v))])
    assert sizes.agg(F.max("held")).first()[0] <= 8 << 20
