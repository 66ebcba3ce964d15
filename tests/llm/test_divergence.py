"""The source audit against a plain count of every term."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from comptoir.llm import divergence
from comptoir.llm.words import hash_words

SCHEMA = "doc_id long, text string, lang string, source string, term string"


def plain_audit(rows, least=10, top=10):
    """The result of :func:`divergence.audit` with dictionaries and Python's whole numbers."""
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    documents, counts, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(fold))
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
        langs[lang or ""].add(source or "")
    found = []
    for lang, sources in langs.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // total for t in kept}

        own = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(sum((own[s][t] - own[o][t]) ** 2 // (own[s][t] + own[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [((own[s][t] - whole[t]) ** 2 // (own[s][t] + whole[t]), t) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, values in (("pair", pairs), ("term", sorted(terms, key=lambda v: (-v[0], v[1].encode()))[:top])):
                values.sort(key=lambda v: (-v[0], v[1].encode()))
                found += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(values, 1)]
    return sorted(found)


def made_up_rows():
    """Made-up texts in which every source prefers other words, with nulls, repeated rows and sources without terms."""
    random = np.random.default_rng(3)
    words = [f"{a}{b}" for a in ("Ri", "sto", "élé", "日本", "wIn", "zu") for b in ("ver", "ne", "phant", "dow", "É", "x\N{GRINNING FACE}")]
    rows = []
    for i in range(240):
        source, lang = int(random.integers(0, 5)), ("en", "de", None)[i % 3]
        chosen = random.choice(words, 30, p=np.roll(np.linspace(1, 5, len(words)), 7 * source) / np.linspace(1, 5, len(words)).sum())
        rows.append((i, "1_2 ".join(chosen.tolist()), lang, f"s{source}" if source else None, "x"))
    return [*rows, rows[0], rows[0], (900, None, "en", "empty", None), (901, " 12 \n", "fr", "a", None), (902, "bon jour", "fr", "b", None)]


@pytest.mark.parametrize("shard_terms,pass_shards", [(1 << 16, 64), (5, 2)])
def test_audit_equals_a_plain_count(spark, monkeypatch, shard_terms, pass_shards):
    monkeypatch.setattr(divergence, "SHARD_TERMS", shard_terms)
    monkeypatch.setattr(divergence, "PASS_SHARDS", pass_shards)
    rows = made_up_rows()
    found = divergence.audit(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain_audit(rows)


def test_an_empty_table_has_an_empty_audit(spark):
    assert divergence.audit(spark.createDataFrame([], SCHEMA)).collect() == []


def test_perfect_hash_has_one_slot_per_term():
    terms = pa.array([f"w{i}" for i in range(5000)], pa.large_string())
    table = divergence.PerfectHash.build(terms)
    table = divergence.PerfectHash(table.terms, table.bitmaps())
    assert sorted(table.find(terms, hash_words(terms)).tolist()) == list(range(5000))
    others = pa.array([f"v{i}" for i in range(5000)], pa.large_string())
    assert (table.find(others, hash_words(others)) == -1).all()


def test_terms_with_equal_hashes_keep_slots_of_their_own(monkeypatch):
    monkeypatch.setattr(divergence, "hash_words", lambda words: np.array([len(w) for w in words.to_pylist()], np.uint64))
    terms = pa.array(["a", "b", "cc", "ddd", "eee"], pa.large_string())
    table, asked = divergence.PerfectHash.build(terms), pa.array(["zzz", "eee", "a", "b", "cc", "x", "ddd"], pa.large_string())
    slots = table.find(asked, divergence.hash_words(asked)).tolist()
    assert slots[0] == slots[5] == -1 and sorted(slots[1:5] + slots[6:]) == [0, 1, 2, 3, 4]


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([0, 7, 800_000_000_000]), 1_600_000_000_123
    assert divergence.shares(counts, np.array(total)).tolist() == [1 + 10**9 * (c + 2) // total for c in counts.tolist()]
