"""Vector codes against a plain computation over every vector and entry."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from comptoir.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """The result of :func:`vector_codes.compress`, one vector, part and entry at a time."""
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[list(c[p]) for c in cut[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for c in cut:
                members.setdefault(nearest(p, c[p])[1], []).append(c[p])
            for i, group in members.items():
                books[p][i] = [sum(x) // len(group) for x in zip(*group, strict=True)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    found = [[nearest(p, c[p]) for p in range(parts)] for c in cut]
    errors, labels = [sum(d for d, _ in f) for f in found], [label for *_, label in kept]
    total = {label: sum(e for e, own in zip(errors, labels, strict=True) if own == label) for label in labels}
    return [(i, "".join(f"{e:02x}" for _, e in f), error, total[label], digest) for (i, _, label), f, error in zip(kept, found, errors, strict=True)]


def made_up_rows(n: int):
    """Vectors in loose groups, made up for the test, with ties, repeated rows and unusable ones."""
    random = np.random.default_rng(5)
    centres = random.normal(0, 0.3, (7, 32))
    rows = [(int(i * 3), (centres[i % 7] + random.normal(0, 0.02 * (i % 4), 32)).tolist(), int(i % 5) or None, "x") for i in range(n)]
    unusable = [None, [], [None] * 32, [math.nan] + [0.1] * 31, [math.inf] * 32, [0.1] * 31 + [None]]
    return [*rows, rows[3], rows[3], *((9000 - i, v, 1, None) for i, v in enumerate(unusable))]


@pytest.mark.parametrize("n", [5, 400])
def test_codes_equal_a_plain_computation(spark, n):
    rows = made_up_rows(n)
    found = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, found)) == sorted(plain_codes(rows))


def test_tables_without_usable_vectors_have_no_codes(spark):
    for rows in ([], [(1, None, None, None), (2, [None], 3, None)]):
        assert vector_codes.compress(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_any_starting_ball_leads_to_the_nearest_entry():
    random = np.random.default_rng(1)
    vectors, entries = random.integers(-20, 20, (3000, 3)), random.integers(-20, 20, (50, 3))
    entries[7] = entries[3]  # equally near ones: the lower index wins
    squared = ((vectors[:, None] - entries[None]) ** 2).sum(axis=2)
    for start in (0, 49):
        own, distance = vector_codes.ball_assign(vectors, entries, np.full(3000, start))
        assert (own == squared.argmin(axis=1)).all() and (distance == squared.min(axis=1)).all()


def test_decoded_vectors_are_close(spark):
    rows = made_up_rows(400)[:400]
    codes, books = vector_codes.learn_codes(vector_codes.whole_vectors(spark.createDataFrame(rows, SCHEMA)))
    found = sorted(vector_codes.encode(codes, books).collect())
    near = vector_codes.decode(np.array([r.codes for r in found]), books)
    assert np.abs(near - np.array([r[1] for r in rows])).mean() < 0.02
