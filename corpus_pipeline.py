"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. Results are materialized to shared storage, so a failure
recomputes at most one stage. All stages except the last preserve the input columns.

Null and empty texts pass the toxicity and contamination filters. They are deduplicated to a single
document, which is packed as just the EOS token. Duplicate rows are removed and null IDs are allowed. Long
texts are not truncated. Extra columns may have any name, and empty input produces empty output.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from kennelworks.llm.corpus import store
from kennelworks.llm.decontamination import drop_contaminated
from kennelworks.llm.exact_dedup import drop_exact_duplicates
from kennelworks.llm.jaccard_join import JaccardJoin
from kennelworks.llm.queries import packing_plan, read_benchmark, fit_toxicity_model
from kennelworks.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split and drop documents that score 0.3 or higher."""
    return drop_toxic(docs, fit_toxicity_model(docs, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest ID."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return JaccardJoin(docs, width=5, threshold=0.8).deduplicated()


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("jaccard_join", without_near_copies),
    ("decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which also contains ``labels`` and ``benchmark``."""
    docs = spark.read.parquet(posixpath.join(sf_dir, "documents.parquet"))
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
