"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from comptoir.llm import fingerprints, interpolation, language, mixing, pieces, quality, toxicity, url_rules, wavelet
from comptoir.llm.folds import fold, sample_by

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, id string"
WORDS = "river stone cloud paper window garden letter bridge candle forest mirror ladder".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n).tolist())


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with nulls, empty and long texts, repeated rows and columns named like the operators' own."""
    texts = [None, "", "  \n\t ", "one", "a b c d", prose(1, 400), prose(1, 400), prose(1, 399) + " changed", prose(2, 3000), "héé " * 70, "x\n" * 60]
    texts += [prose(seed, 80) for seed in range(10, 30)]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_token_shards_hold_the_tokenizer_ids(spark, docs, empty, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    wavelet.write_tokens(docs, f"{scratch}/t", file, end_id=2, shard_tokens=500)
    shards, tokenizer, start = wavelet.read_shards(spark, f"{scratch}/t"), Tokenizer.from_file(file), 0
    found = sorted(wavelet.document_digests(shards).collect(), key=lambda r: r.start)
    expected = sorted(((r.doc_id, r.text or "") for r in docs.collect()))
    assert len(found) == len(expected)
    wanted = tokenizer.encode("river", add_special_tokens=False).ids[0]
    places = []
    for row, (doc_id, text) in zip(found, expected, strict=True):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        places += [(doc_id, i) for i, x in enumerate(ids) if x == wanted]
    assert sorted(map(tuple, wavelet.find_token(shards, wanted).collect())) == sorted(places)
    wavelet.write_tokens(empty, f"{scratch}/e", file, end_id=2)
    assert wavelet.document_digests(wavelet.read_shards(spark, f"{scratch}/e")).count() == 0


def test_words_encoded_in_runs_have_the_ids_of_single_words():
    """Made-up words with marks, control characters and blanks other than ASCII's at their ends."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = wavelet._WordEncoder(file.read())
    odd = ["\u0301x", "\u00a0", "\u00a0a", "e\u0301", "'s", "x's", "</s>", "\x1f", "\u200b", "漢字", "İ", "12", "and,", "\x00", "🙂🙂"]
    texts = [*odd, *(f"w{i}{x}" for i, x in enumerate(odd * 5)), *WORDS * 4]
    ids, sizes = encoder._encode_words(texts)
    found = [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])]
    assert found == [encoder.tokenizer.encode(w, add_special_tokens=False).ids for w in texts]
    assert [len(x) for x in encoder._encode_words([])] == [0, 0]


def test_wavelet_matrix_answers_like_a_plain_array():
    ids = np.random.default_rng(0).integers(0, 300, 3000)
    shard = wavelet.TokenShard(wavelet.write_shard(ids, np.array([0, 3000]), 9))
    assert (shard.tokens() == ids).all() and (shard.access(range(3000)) == ids).all()
    for token in (0, 7, 299, 511, 512):
        assert (shard.occurrences(token) == np.flatnonzero(ids == token)).all()
        assert shard.count(token, 1234) == (ids[:1234] == token).sum()


def test_toxicity_separates_held_out_texts(spark, empty):
    # made-up insults among made-up prose
    rows = [(i, prose(i, 60) + (" you blockhead" if i % 3 == 0 else " you friend") + " " + prose(i + 999, 20), int(i % 3 == 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled.where(fold("doc_id", 5) != 0))
    judged = toxicity.score(labelled, model).join(labelled.where(fold("doc_id", 5) == 0), "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in judged]) > 0.95
    assert toxicity.fit(empty.selectExpr("doc_id", "text", "1 AS toxic")) is None
    assert {r.score for r in toxicity.score(labelled, None).collect()} == {0.0}


def test_quality_measures_and_guarantee(spark, docs, empty):
    for row in quality.with_measures(docs).collect():
        w = words(row.text)
        runs = Counter(zip(w, w[1:], w[2:], strict=False))
        repeated = {i + k for i, run in enumerate(zip(w, w[1:], w[2:], strict=False)) if runs[run] > 1 for k in range(3)}
        lines = [x for x in (row.text or "").split("\n") if words(x)]
        m = row.measures
        assert (m.n_words, m.word_chars, m.n_repeat_words, m.n_dup_lines) == (len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines)))
    from math import comb

    cases = [(0, 10, 0.1), (3, 100, 0.1), (20, 5000, 0.01), (9, 20, 0.5)]
    for k, n, p in cases:
        exact = sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        got = spark.range(1).select(quality.binomial_at_most(quality.F.lit(k), quality.F.lit(n), p)).first()[0]
        assert got == pytest.approx(exact, rel=1e-8)
    labels = docs.selectExpr("doc_id", "1 AS quality")
    assert quality.keep_good(docs, labels).columns == docs.columns
    assert quality.judge(empty, labels).count() == 0


def test_mixture_moves_margins_to_their_targets(spark, docs, empty):
    mixed = mixing.mix(docs).toPandas()
    assert len(mixed) == docs.count() and mixed.probability.between(0, 1).all()
    assert mixing.sample_mixture(docs).columns == docs.columns
    assert mixing.mix(empty).count() == 0

    # made-up corpus: 1000 documents of ten words; "c" has 2 % of the tokens and is to have 10 % of a sample of half
    rows = [(i, "word " * 10, "c" if i % 50 == 0 else "ab"[i % 2], "xy"[i % 3 == 0], "pq"[i % 7 == 0]) for i in range(1000)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, subject string")
    stated = {
        "source": spark.createDataFrame([("a", 0.6), ("b", 0.3), ("c", 0.1), ("none", 0.2)], "source string, share double"),
        "lang": spark.createDataFrame([("x", 0.5), ("y", 0.5)], "lang string, share double"),
        "topic": spark.createDataFrame([("p", 0.8), ("q", 0.2)], "topic string, share double"),
    }
    for kept, sources in ((0.5, {"a": 0.64, "b": 0.32, "c": 0.04}), (0.1, {"a": 0.6, "b": 0.3, "c": 0.1})):
        mixed = mixing.mix(corpus, stated, kept, F.col("subject")).cache()
        for margin, wanted in (("source", sources), ("lang", {"x": 0.5, "y": 0.5}), ("topic", {"p": 0.8, "q": 0.2})):
            assert {r[0]: r.sampled for r in mixing.shares(mixed, margin).collect()} == pytest.approx(wanted, abs=1e-3)
        assert mixed.agg(F.sum("probability")).first()[0] == pytest.approx(1000 * kept, rel=1e-2)


def test_a_sample_of_very_many_labels(spark):
    rows = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 3000, "hot").otherwise(F.col("id").cast("string")).alias("lang"))
    found = sample_by(rows, "lang", 500)
    assert found.where("lang != 'hot'").count() == 6000 and 350 < found.where("lang = 'hot'").count() < 650


def test_language_of_held_out_texts(spark, docs):
    stems = {"aa": ["kalo", "mira", "tuno"], "bb": ["schr", "wachz", "greft"]}  # two made-up languages
    rows = [(i, " ".join(np.random.default_rng(i).choice(stems[la], 30).tolist()), la) for i, la in enumerate(["aa", "bb"] * 60)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(*language.training_passages(known.where(fold("doc_id", 3) != 1)))
    found = language.predict_languages(known, model).join(known, "doc_id").where(fold("doc_id", 3) == 1).collect()
    assert all(r.lang_pred == r.lang for r in found)
    odd = {r.doc_id: r.lang_pred for r in language.predict_languages(docs, model).collect()}
    assert odd[0] == odd[1] == odd[2] == "und"


def test_pieces_are_those_of_the_library(docs, empty):
    import sentencepiece

    file = pieces.model_path()
    library, own = sentencepiece.SentencePieceProcessor(model_file=file), pieces.Pieces.load(file)
    letters, draw = list("ab cde\nfgh é🙂ß中 tion▁"), np.random.default_rng(4)
    texts = ["", None, " ", "   two  spaces ", "aaaaaaa aaaa", *("".join(draw.choice(letters, draw.integers(0, 40))) for _ in range(2000))]
    ids, starts = pieces.encode(own, pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:], strict=False)] == library.encode([t or "" for t in texts])
    encoded = pieces.encode_documents(docs, file)
    assert encoded.columns == [*docs.columns, "pieces"]
    assert all((r.text or "") == r.decoded for r in pieces.decode_documents(encoded, file).collect())
    assert pieces.encode_documents(empty, file).count() == 0


def test_pieces_decode_like_the_library(spark):
    import sentencepiece

    file = pieces.model_path()
    library, own = sentencepiece.SentencePieceProcessor(model_file=file), pieces.Pieces.load(file)
    rows = [[], library.encode("  two words é中"), [own.first_byte + 0xC3], library.encode("end")]
    ids, starts = np.array(sum(rows, []), np.int64), np.cumsum([0, *map(len, rows)])
    assert pieces.decode(own, ids, starts).to_pylist() == ["", "  two words é中", "\ufffd", "end"] == library.decode(rows)
    lists = spark.createDataFrame([(rows[1],), (None,)], "pieces array<int>")
    assert [r.decoded for r in pieces.decode_documents(lists, file).collect()] == ["  two words é中", None]


def test_every_document_is_encoded_and_decoded(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = pieces.document_pieces(spark, folder).collect()
    assert {r.doc_id: r.decoded for r in found} == texts and all(r.pieces or not r.decoded for r in found)


def test_url_rules_choose_the_longest_that_fits(spark):
    urls = ["http://A.Example.ORG/es/x?q", "https://example.org/en/12", "http://x.org/", "http://x.org", "ftp://y.com/de/1#a", "//no", None, "http://badexample.org/es/", "http://y.net/de/"]
    rules = spark.createDataFrame(url_rules.RULES, "verdict string, host string, path string")
    rows = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id int, url string, key string")
    found = [(r.rule, r.verdict) for r in url_rules.apply_rules(rows, rules).orderBy("page_id").collect()]
    none = (None, "allow")
    assert found == [("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), none, ("com/de/", "block"), none, none, ("org/", "allow"), none]


def test_language_model_counts_and_scores(docs, empty):
    found = {r.doc_id: r for r in interpolation.score(docs, fold("doc_id", 7) != 2, fold("doc_id", 7) == 5).collect()}
    rows = [(r.doc_id, [*words((r.text or "").lower()), "</s>"]) for r in docs.collect()]
    counts = Counter(w for i, ws in rows if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    total = sum(counts.values())
    for i, ws in rows:
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert row.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws))
        assert row.score < 0
    assert interpolation.score(empty, fold("doc_id", 7) != 2, fold("doc_id", 7) == 5).count() == 0


def test_fingerprints_follow_edits(docs, empty):
    found = fingerprints.fingerprint_neighbours(docs).collect()
    assert len(found) == docs.count()
    text = prose(5, 500)
    one, same, edited, other = fingerprints.fingerprints(pa.array([text, text, text[:1500] + "new" + text[1500:], "".join(reversed(text))]))
    assert one == same and fingerprints.compare(one, edited) > 0.9 > 0.3 > fingerprints.compare(one, other)
    assert fingerprints.fingerprint_neighbours(empty).count() == 0


def test_fingerprints_cover_all_of_a_repetitive_text():
    # made-up units in which a chunk ends, so each repetition adds a letter
    start, one, other = (unit * 600 for unit in ("curllxcs", "fykoxsus", "lzqtrwpd"))
    left, right = fingerprints.fingerprints(pa.array([start + one, start + other]))
    assert 0.4 < fingerprints.compare(left, right) < 0.7


def test_components_match_union_find_over_several_tasks(spark, monkeypatch):
    from comptoir.operators import components

    draw = np.random.default_rng(3)
    edges = [(i, i + 1) for i in range(0, 60)] + [tuple(map(int, draw.integers(100, 400, 2))) for _ in range(150)]
    smallest = {node: node for edge in edges for node in edge}
    for _ in smallest:
        changed = False
        for a, b in edges:
            low = min(smallest[a], smallest[b])
            changed |= (smallest[a], smallest[b]) != (low, low)
            smallest[a] = smallest[b] = low
        if not changed:
            break
    linked = {node for a, b in edges if a != b for node in (a, b)}
    for share in (30, 100_000):
        monkeypatch.setattr(components, "TASK_LINKS", share)
        found = components.components(spark.createDataFrame(edges, "a long, b long").repartition(8)).collect()
        assert len(found) == len(linked) and dict(map(tuple, found)) == {node: smallest[node] for node in linked}


def test_labels_join_only_the_texts_of_drawn_documents(spark):
    docs = spark.range(400).select((F.col("id") % 300).alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    labels = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 3 == 0).cast("long").alias("toxic"))
    labelled = toxicity.with_labels(docs, labels, "toxic")
    found = toxicity._sampled(labelled, 60)
    assert sorted(found.collect()) == sorted(sample_by(labelled, "toxic", 60).collect())
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Join LeftSemi") > plan.index("Join Inner")  # the draw comes below the labels


def test_raking_plans_do_not_grow_with_the_margins(spark, docs, monkeypatch):
    plans, stored = [], mixing.stored
    monkeypatch.setattr(mixing, "stored", lambda df, name: plans.append((name, df._jdf.queryExecution().analyzed().toString())) or stored(df, name))
    mixing.mix(docs).count()
    assert {plan.count("Aggregate") for name, plan in plans if name == "mixing-round"} == {1}
