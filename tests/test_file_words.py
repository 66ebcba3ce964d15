"""Weights of words in files against SQL."""

from __future__ import annotations

import pytest

from comptoir.plans import text

from .conftest import duck, duck_rows, tables_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_word_weights_match_sql(spark, tables):
    folder = tables_dir(tables)
    columns = ["file_name", "texte", "occurrences", "files"]
    expected = {tuple(r[c] for c in columns): r["weight"] for r in duck_rows(duck(folder), text.FILE_WORD_WEIGHTS_SQL)}
    found = text.file_word_weights(spark, folder)
    assert found.columns == [*columns, "weight"]
    found = {tuple(r[:4]): r.weight for r in found.collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(w, abs=1e-12) for k, w in expected.items())
