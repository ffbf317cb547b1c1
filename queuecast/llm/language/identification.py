"""Train a language identification model on labelled documents and apply it to a corpus.

Each text is split into consecutive segments of `SEGMENT_BYTES` and scored by a bidirectional GRU. The per-byte
language probabilities are mean-pooled into document probabilities. Inference requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.llm.batches import (
    expand_ranges,
    flatten_text_bytes,
    find_run_boundaries,
    slice_texts_by_bytes,
)
from queuecast.llm.language.network import PADDING, Network, fit, predict_probabilities
from queuecast.llm.sampling import hashed_sample

UNDETERMINED = "und"
SEGMENT_BYTES = 64
SEGMENTS_PER_TRAINING_ROW = 8
# Sized so that the arrays for one time step fit in the CPU cache.
SEGMENTS_PER_BATCH = 2048
CHUNK_BYTES = 1 << 21
MAX_LANGUAGES = 1000


class LanguageModel(NamedTuple):
    """A trained network and its languages in class order. `network` is None if `languages` is empty."""

    languages: tuple[str, ...]
    network: Network | None


def train_language_model(
    labelled_df: DataFrame,
    max_rows: int = 4000,
    hidden_size: int = 8,
    steps: int = 160,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the `text` and `lang` of at most `max_rows` rows, sampled evenly across languages.

    Each sampled row contributes a fixed number of segments from anywhere in its text. Rows with a null language
    or no letters are ignored; if none remain, the model is empty. `hidden_size` is the hidden state size per
    direction: the default suits a handful of languages, and larger values increase the cost per byte.
    """
    train_df = labelled_df.select("text", "lang").filter(F.col("lang").isNotNull())
    counts = dict(train_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different values")
    if not counts:
        return LanguageModel((), None)

    fractions = F.create_map(
        *(
            F.lit(x)
            for lang, n in counts.items()
            for x in (lang, max_rows / len(counts) / n)
        )
    )
    segments_df = train_df.filter(has_letter()).select(
        "lang", F.xxhash64("text", "lang").alias("key"), _sample_training_segments()
    )
    sample = hashed_sample(
        segments_df, F.col("key"), fractions[F.col("lang")], max_rows
    )
    if not sample.num_rows:
        return LanguageModel((), None)

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    segments, _ = _split_into_segments(
        *flatten_text_bytes(sample["excerpts"].combine_chunks().flatten())
    )
    network = fit(
        segments.T, labels.repeat(SEGMENTS_PER_TRAINING_ROW), hidden_size, steps, seed
    )
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and `score`, its probability.

    Predictions depend only on `text`, so duplicate rows are kept and other columns may be null. Existing
    `lang_pred` and `score` columns are overwritten. Texts that are null or have no letters get `und` and 0, as
    do all texts if the model is empty. Ties go to the language that sorts first.
    """
    prediction = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model.languages:

        @F.arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            probs = np.concatenate(
                [
                    _mean_pool_probabilities(model, texts[chunk])
                    for chunk in slice_texts_by_bytes(texts, CHUNK_BYTES)
                ]
            )
            languages = pa.array(model.languages).take(probs.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [languages, probs.max(axis=1).clip(0, 1)], ["lang", "score"]
            )

        # Mark the UDF nondeterministic so that a downstream filter on its result does not evaluate it twice.
        prediction = F.when(
            has_letter(), predict_language.asNondeterministic()("text")
        ).otherwise(prediction)
    predictions_df = docs.withColumn("lang_pred", prediction)
    return predictions_df.withColumns(
        {"lang_pred": F.col("lang_pred.lang"), "score": F.col("lang_pred.score")}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Run `identify_languages` and keep rows in `languages` (default: all known) that score at least `min_score`.

    An empty model cannot classify texts, so in that case only texts without letters are dropped.
    """
    predictions_df = identify_languages(docs, model)
    if not model.languages:
        return predictions_df.filter(has_letter())
    return predictions_df.filter(
        F.col("lang_pred").isin(*languages or model.languages)
        & (F.col("score") >= min_score)
    )


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return byte spans with the same predicted language: `doc_id`, `start`, `end` (exclusive) and `lang`.

    Null and empty texts produce no spans. If the model is empty, so is the result.
    """

    def predict_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in slice_texts_by_bytes(batch["text"], CHUNK_BYTES)
        ):
            text_bytes, lengths = flatten_text_bytes(rows["text"])
            segments, _ = _split_into_segments(text_bytes, lengths)
            labels = np.concatenate(
                [probs.argmax(axis=0).T for probs in _predict_segments(model, segments)]
            )
            labels = labels[segments != PADDING]
            text_indices = np.arange(len(rows)).repeat(lengths)
            bounds = find_run_boundaries(text_indices * len(model.languages) + labels)
            starts = bounds[:-1]
            offsets = (lengths.cumsum() - lengths)[text_indices[bounds[:-1]]]
            ids = rows["doc_id"].take(text_indices[starts])
            languages = pa.array(model.languages).take(labels[starts])
            yield pa.record_batch(
                dict(
                    doc_id=ids,
                    start=starts - offsets,
                    end=bounds[1:] - offsets,
                    lang=languages,
                )
            )

    texts_df = docs.select(F.col("doc_id").cast("long"), "text").filter(
        (F.col("text") != "") & bool(model.languages)
    )
    return texts_df.mapInArrow(
        predict_spans, "doc_id long, start long, end long, lang string"
    )


def has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_training_segments() -> Column:
    """Sample training segments from across the text at deterministic, hash-based offsets."""
    text_bytes = F.col("text").cast("binary")
    num_offsets = F.greatest(F.octet_length("text") - SEGMENT_BYTES + 1, F.lit(1))
    starts = (
        F.pmod(F.hash(F.lit(i), "text"), num_offsets) + 1
        for i in range(SEGMENTS_PER_TRAINING_ROW)
    )
    return F.array(
        *(F.substring(text_bytes, start, SEGMENT_BYTES) for start in starts)
    ).alias("excerpts")


def _split_into_segments(
    text_bytes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded segments. Return the segments, one per row, and the text index of each."""
    counts = -(-lengths // SEGMENT_BYTES)
    tokens = np.full(counts.sum() * SEGMENT_BYTES, PADDING, np.int16)
    is_content = np.ones(len(tokens), bool)
    pad_lengths = counts * SEGMENT_BYTES - lengths
    is_content[
        expand_ranges(counts.cumsum() * SEGMENT_BYTES - pad_lengths, pad_lengths)
    ] = False
    tokens[is_content] = text_bytes
    return tokens.reshape(-1, SEGMENT_BYTES), np.arange(len(lengths)).repeat(counts)


def _predict_segments(
    model: LanguageModel, segments: np.ndarray
) -> Iterator[np.ndarray]:
    for start in range(0, len(segments), SEGMENTS_PER_BATCH):
        yield predict_probabilities(
            model.network, segments[start : start + SEGMENTS_PER_BATCH].T.copy()
        )


def _mean_pool_probabilities(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Average the per-byte language probabilities over each text."""
    text_bytes, lengths = flatten_text_bytes(texts)
    segments, text_indices = _split_into_segments(text_bytes, lengths)
    totals = np.zeros((len(texts), len(model.languages)))
    if len(segments):
        np.add.at(
            totals,
            text_indices,
            np.concatenate(
                [probs.sum(axis=1).T for probs in _predict_segments(model, segments)]
            ),
        )
    return totals / np.maximum(lengths, 1)[:, None]
