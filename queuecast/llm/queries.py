"""Queries that run each operator on its full table in a data directory with production settings, as flat reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.chat import expand_prefix_targets, parse_turns, trainable_text
from queuecast.llm.decontamination.leaks import find_leaks
from queuecast.llm.extraction.style_tree import extract_main_text
from queuecast.llm.language.identification import (
    identify_languages,
    train_language_model,
)
from queuecast.llm.mixing import measure_documents, plan_mix, report_mix
from queuecast.llm.near_duplicates.grouping import group_near_duplicates
from queuecast.llm.neighbours.search import build_index, search_index
from queuecast.llm.personal_data.examples import generate_synthetic_examples
from queuecast.llm.personal_data.patterns import PATTERN_KINDS
from queuecast.llm.personal_data.tagging import find_personal_data, train_tagger
from queuecast.llm.repeats.removal import remove_repeats
from queuecast.llm.tables import read_corpus_table

# Assigned cyclically to the sources, sorted in code point order.
SOURCE_WEIGHTS = (5, 2, 1)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a SHA-256 digest of the pattern matches."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    tagged_df = find_personal_data(
        read_corpus_table(spark, data_dir, "documents"),
        train_tagger(generate_synthetic_examples(spark)),
    )
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    digest = F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256")
    return tagged_df.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        digest,
        serialize_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(F.col("vec_id") % 100 == 0)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def chat_example_digests(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples, then parse them back to digest each conversation's turns and trainable text."""
    examples = expand_prefix_targets(turns, keep_unanswered=True)
    parsed_df = examples.withColumn(
        "turns", F.when(F.col("is_whole"), parse_turns(F.col("text")))
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    conversations = parsed_df.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.sort_array(
            F.collect_list(F.struct("n_turns", trainable_text().alias("text")))
        ).alias("targets"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    target_text = F.array_join("targets.text", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length(target_text).cast("long").alias("loss_chars"),
        F.sha2(target_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each benchmark item found in a document, with its position and similarity."""
    return find_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% of documents marked `held_out` are excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the data mix, along with its source's size and target."""
    doc_stats = measure_documents(read_corpus_table(spark, data_dir, "documents"))
    return report_mix(doc_stats, plan_mix(doc_stats, SOURCE_WEIGHTS))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all occurrences of every duplicated 200-byte substring."""
    deduplicated_df = remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), keep_first=False
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
