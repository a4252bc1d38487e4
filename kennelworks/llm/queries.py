"""Queries that run each operator with its production settings on the full tables in a folder.

Results summarize texts, token ids and spans as lengths and digests, so that two runs are cheap to
compare. The input tables are ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``toxic``)
and ``benchmark`` (``item_id``, ``text``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.llm.chat_format import extract_loss_texts, parse_turns
from kennelworks.llm.decontamination import find_contamination
from kennelworks.llm.exact_dedup import find_exact_duplicates
from kennelworks.llm.jaccard_join import JaccardJoin
from kennelworks.llm.licenses import EXACT_NOTICES, scan_licenses
from kennelworks.llm.packing import tokenize_and_split, pack_pieces
from kennelworks.llm.sharding import assign_shards, shard_for_key
from kennelworks.llm.substring_dedup import deduplicate_substrings
from kennelworks.llm.token_files import read_tokens, write_tokens
from kennelworks.llm.tokens import resolve_tokenizer_path
from kennelworks.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from kennelworks.sources.tables import read_table
from kennelworks.storage import scratch_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
NUM_SHARDS = 40


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents", ["doc_id", "text"])


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "benchmark", ["item_id", "text"])


def _is_held_out() -> Column:
    """Return a predicate selecting the deterministic 25% of ids that are held out for model evaluation."""
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")


def fit_toxicity_model(documents: DataFrame, folder: str) -> ToxicityModel:
    """Train the toxicity model on the folder's labels, excluding the holdout set."""
    labels = read_table(documents.sparkSession, folder, "labels", ["doc_id", "toxic"])
    return train_toxicity(documents, labels.filter(~_is_held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score and predicted label."""
    documents = _documents(spark, folder)
    scored = score_toxicity(documents, fit_toxicity_model(documents, folder))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    return find_contamination(
        _documents(spark, folder), read_benchmark(spark, folder)
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
        "bigint(zeroifnull(longest.length)) AS longest_match",
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with its license notices, and locate the exact-phrase matches."""
    exact_matches = F.filter(
        "matches",
        lambda match: match["label"].isin([notice.label for notice in EXACT_NOTICES]),
    )
    return (
        scan_licenses(_documents(spark, folder))
        .withColumn("plain", exact_matches)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(plain)) AS n_base",
            "array_min(plain.first_word) AS first_word",
            "array_max(plain.first_word) AS last_word",
            "array_join(sort_array(array_distinct(plain.label)), ',') AS base_labels",
            "array_join(labels, ',') AS labels",
            "score",
        )
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace."""
    return find_exact_duplicates(_documents(spark, folder))


def shard_assignment(
    spark: SparkSession, folder: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot by id, and report its shard if one more shard were added."""
    records = _documents(spark, folder).selectExpr(
        "doc_id",
        "zeroifnull(octet_length(text)) + 16L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    shard_after_resize = shard_for_key(F.col("record.doc_id"), shards + 1).alias(
        "grown_shard"
    )
    return assign_shards(records, shards).select(
        "record.*", F.lit("key").alias("law"), "shard", "slot", shard_after_resize
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen substrings of at least 100 bytes, and summarize the result for each document."""
    return deduplicate_substrings(_documents(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packing_plan(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack the documents into 2048-token sequences, using token id 0 as the end-of-document marker."""
    pieces = tokenize_and_split(
        documents,
        resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_folder),
        end_id=0,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the sequence id and offset of every document piece."""
    return packing_plan(_documents(spark, folder), tokenizer_folder)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations, and hash their turns and the text covered by their loss masks."""
    loss_texts = extract_loss_texts(F.col("formatted"), F.col("loss_spans"))
    parsed = formatted.withColumns(
        {
            "turns": parse_turns(F.col("formatted")),
            "trained": F.array_join(loss_texts, ""),
        }
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def token_round_trip(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write all documents to token files with end-of-document id 2, then read back and summarize each document."""
    output = output or scratch_path(spark)
    write_tokens(
        _documents(spark, folder),
        output,
        resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_folder),
        end_id=2,
    )
    return (
        read_tokens(spark, output).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.9 over three-word shingles."""
    groups = JaccardJoin(_documents(spark, folder), width=3, threshold=0.9).groups()
    return groups.select("doc_id", "n_shingles", "component_id", "representative_id")
