"""Entry points that run each operator on a corpus folder with its production settings."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm import (
    bpe,
    decontamination,
    jaccard,
    language_model,
    passages,
    pii,
    quality,
    secret_scan,
    token_files,
    vector_search,
)
from tarn.llm.arrays import RaggedArray
from tarn.llm.corpus import in_fold, read_table
from tarn.workspace import new_folder


def ppm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with PPM and word unigram models trained on six of seven folds."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 7)
    baseline = language_model.unigram_scores(docs, ~held_out).withColumnRenamed(
        "score", "base_score"
    )
    return baseline.join(language_model.ppm_scores(docs, ~held_out), "doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        (F.col("code_bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def token_planes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write token ids as compressed byte planes and return each document's offset and checksum."""
    output = output or new_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), output)
    return token_files.read_documents(
        spark, output, _compute_checksums, "ids_crc32 long"
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and link count."""
    return jaccard.similarity_join(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a quality model trained on the labels in three of four folds."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    weights = quality.train(docs, read_table(spark, folder, "labels").where(~held_out))
    scores = quality.score(docs, weights)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents, returning digests of the token ids and decoded text."""
    ids_csv = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return bpe.round_trip(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    docs = read_table(spark, folder, "documents")
    return passages.remove_repeats(docs, passages.find_repeats(docs))


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 matches by inner product for each vector whose id is divisible by 100."""
    vector = vector_search.quantize(F.col("embedding")).alias("vector")
    vectors = read_table(spark, folder, "embeddings").select("vec_id", vector)
    return vector_search.search(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def secret_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets, with ``source`` as the owner and ``doc_id`` as the repository."""
    docs = read_table(spark, folder, "documents")
    kind_rank = F.array_position(F.lit(secret_scan.KINDS), F.col("kind"))
    span = F.struct("start", kind_rank, "end", "kind", "verdict")
    findings = secret_scan.find_secrets(docs).groupBy("doc_id")
    findings = findings.agg(F.sort_array(F.collect_list(span)).alias("spans"))
    spans = F.coalesce("spans", F.array())
    base_spans = F.filter(spans, lambda span: span.kind.isin(secret_scan.BASE_KINDS))
    doc_ids = docs.select("doc_id").dropna().distinct()
    return doc_ids.join(findings, "doc_id", "left").select(
        "doc_id",
        *_span_columns(spans, base_spans, secret_scan.BASE_KINDS),
        *[
            _count_occurrences(spans.verdict, verdict)
            for verdict in ("live", "example")
        ],
    )


def benchmark_tiling(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for benchmark contamination."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """List the PII spans in each document."""
    detector = pii.fit_detector(pii.starter_examples(spark))
    findings = detector.find(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )

    def add_sort_key(span: Column) -> Column:
        return F.struct(
            F.array_position(F.lit(pii.KINDS), span.kind), span.alias("span")
        )

    sorted_spans = F.sort_array(F.transform("spans", add_sort_key))["span"].alias(
        "spans"
    )
    spans = F.col("spans")
    base_spans = F.filter(spans, lambda span: span.is_base)
    columns = _span_columns(spans, base_spans, ["email", "ip", "card", "phone"])
    return findings.select("doc.doc_id", sorted_spans).select("doc_id", *columns)


def _span_columns(
    spans: Column, base_spans: Column, base_kinds: list[str]
) -> list[Column]:
    """Return base span counts per kind, a digest of the base spans, and all spans as a string."""

    def format_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(span_array, lambda s: F.concat_ws(":", s.kind, s.start, s.end)),
            ",",
        )

    counts = [_count_occurrences(base_spans.kind, kind) for kind in base_kinds]
    return [
        *counts,
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def _count_occurrences(values: Column, target: str) -> Column:
    return (
        F.size(F.filter(values, lambda value: value == target))
        .cast("long")
        .alias(f"n_{target}")
    )


def _compute_checksums(documents: RaggedArray) -> list[int]:
    return [zlib.crc32(ids.astype("<u4")) for ids in documents]
