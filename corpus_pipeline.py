"""Filter, deduplicate, decontaminate, redact and tokenize raw documents for training.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which
also contains ``labels`` and ``benchmark``. All stages except the last preserve the input columns.

Edge cases: the filtering stages drop rows with a null ``doc_id`` and deduplicate by id, keeping
the row whose text sorts last. Null text is treated as empty but stays null in the output. Other
nulls and extra columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm import bpe, decontamination, jaccard, pii, quality
from tarn.llm.corpus import read_table
from tarn.session import build_session
from tarn.workspace import keeps_only_result, materialize_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop low-quality documents."""
    weights = quality.train(
        *(read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return quality.drop_low_quality(docs, weights)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return jaccard.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars`` from the redacted text."""
    detector = pii.fit_detector(pii.starter_examples(spark))
    return detector.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ``ids``, token count and decoded ``text`` for each ``doc_id``."""
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return bpe.round_trip(docs).select(
        "doc_id", "ids", n_tokens, F.col("decoded").alias("text")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


@keeps_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline on the corpus directory given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder of the corpus tables")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
