"""Document folds and bounded training samples that do not depend on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.operators.joins import bounded_broadcast
from comptoir.sources.tables import stored


def fold(doc_id: str | Column, n: int) -> Column:
    """Fold 0 to n - 1 of a document: the crc32 of its id's decimal text, modulo ``n`` (null id: null)."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str) else doc_id.cast("string").cast("binary")) % n


def sample_by(rows: DataFrame, label: str, size: int, key: str = "doc_id", seed: int = 7) -> DataFrame:
    """About ``size`` rows of each value of ``label`` (all, where there are fewer), chosen by a hash of ``key``.

    The labels' shares are joined to the rows, so there may be any number of labels. A null label has no rows.
    """
    share = F.least(F.lit(1.0), F.lit(float(size)) / F.count("*")).alias("_share")
    shares = stored(rows.where(F.col(label).isNotNull()).groupBy(label).agg(share), "label-shares")
    drawn = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 30)) < F.col("_share") * (1 << 30)
    return rows.join(bounded_broadcast(shares), label).where(drawn).select(*rows.columns)
