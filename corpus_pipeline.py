"""From raw documents to training data: filter, deduplicate, mix and encode the ``documents`` table.

Every stage works on all that the one before it kept, and its result is written to the session's
shared folder and read back, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.llm import mixing, pieces, quality, similarity, toxicity
from comptoir.llm.folds import fold
from comptoir.sources.tables import read_table, stored


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that a quality rule rejects."""
    return quality.keep_good(docs, read_table(spark, tables_dir, "labels"))


def not_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    return toxicity.leave_out_toxic(docs, toxicity.fit(toxicity.with_labels(docs, labels, "toxic")))


def no_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return similarity.keep_one(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics come near their target shares."""
    return mixing.sample_mixture(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the ids of each text's pieces."""
    return pieces.encode_documents(docs, pieces.model_path())


STAGES = [
    ("quality rules", good_quality),
    ("toxicity", not_toxic),
    ("n-gram Jaccard join", no_near_copies),
    ("mixing sources to target weights", mixed),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
