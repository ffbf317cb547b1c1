"""Build a training mix from raw documents: language ID, near-dedup, decontamination, PII redaction and mixing.

spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.decontamination.leaks import drop_contaminated
from queuecast.llm.language.identification import (
    filter_by_language,
    train_language_model,
)
from queuecast.llm.mixing import mix_sources
from queuecast.llm.near_duplicates.grouping import drop_near_duplicates
from queuecast.llm.personal_data.examples import generate_synthetic_examples
from queuecast.llm.personal_data.tagging import redact_personal_data, train_tagger
from queuecast.llm.queries import SOURCE_WEIGHTS
from queuecast.llm.tables import COLUMNS, read_corpus_table
from queuecast.session import build_session
from queuecast.storage.scratch import materialize, temporary

DOCUMENT = COLUMNS["documents"]


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no majority language, using a model trained on the `lang` labels."""
    return filter_by_language(
        docs.select(*DOCUMENT), train_language_model(docs)
    ).select(*DOCUMENT)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ID. Null and blank texts form one group."""
    return drop_near_duplicates(docs.select(*DOCUMENT), shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from `sf_dir`. Documents missing a text or an ID are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars`. All rows are kept, and null text stays null."""
    redacted = redact_personal_data(
        docs.select(*DOCUMENT), train_tagger(generate_synthetic_examples(spark))
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources by weight, one row per sample with its `epoch` and `shard`. Rows with no words are skipped."""
    return mix_sources(docs.select(*DOCUMENT), SOURCE_WEIGHTS)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each stage reads the previous stage's Parquet output.

    Stages ignore columns outside the `documents` schema, and all of them accept an empty table.
    """
    return _run_stages(
        spark, read_corpus_table(spark, sf_dir, "documents"), sf_dir, STAGES
    )


def _run_stages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, stages: list
) -> DataFrame:
    (name, stage), *remaining_stages = stages
    if not remaining_stages:
        return materialize(stage(spark, docs, sf_dir), name)
    with temporary(stage(spark, docs, sf_dir), name) as stage_output:
        return _run_stages(spark, stage_output, sf_dir, remaining_stages)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="a new folder for the mix, with a subfolder for each shard"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.partitionBy("shard").parquet(
        arguments.output_dir
    )
