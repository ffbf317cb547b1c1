"""Train the word-shape tagger and apply it to full texts alongside the regex patterns. Inference needs no shuffle."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.llm.batches import slice_texts_by_bytes
from queuecast.llm.descent import descend
from queuecast.llm.personal_data.crf import (
    forward_backward,
    count_transitions,
    viterbi_decode,
)
from queuecast.llm.personal_data.patterns import PATTERN_KINDS, Span, find_pattern_spans
from queuecast.llm.personal_data.shapes import TokenizedTexts, split_words
from queuecast.llm.sampling import hashed_sample

# Context window: relative positions of the words whose shapes are used to predict a word's label.
CONTEXT_OFFSETS = (-2, -1, 0, 1)
OUTSIDE_LABEL = 0
CHUNK_BYTES = 1 << 19
SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


class Label(NamedTuple):
    """A BIO tag marking a word as beginning or continuing a span. `kind` is empty for words outside any span."""

    kind: str
    continues: bool


class Tagger(NamedTuple):
    """A trained CRF tagger. `emissions` holds weights indexed by context offset, feature and label."""

    labels: list[Label]
    features: dict[str, int]
    emissions: np.ndarray
    transitions: np.ndarray

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans in each text by Viterbi decoding each line."""
        tokens = split_words(texts)
        context_types = [tokens.neighbours(offset) for offset in CONTEXT_OFFSETS]
        scores = _compute_emission_scores(
            _build_feature_indicators(tokens, self.features),
            context_types,
            self.emissions,
        )
        path = viterbi_decode(scores, tokens.line_lengths, self.transitions)

        spans_by_text: list[list[Span]] = [[] for _ in texts]
        tagged_indices = np.flatnonzero(path != OUTSIDE_LABEL)
        text_indices = (
            tokens.text_starts.searchsorted(tokens.starts[tagged_indices], "right") - 1
        )
        line_start_mask = np.isin(
            tagged_indices, tokens.line_lengths.cumsum() - tokens.line_lengths
        )
        for word_index, text_index, is_line_start in zip(
            tagged_indices, text_indices, line_start_mask
        ):
            (kind, continues), text_start = (
                self.labels[path[word_index]],
                tokens.text_starts[text_index],
            )
            start = tokens.starts[word_index] - text_start
            if (
                continues
                and not is_line_start
                and self.labels[path[word_index - 1]].kind == kind
            ):
                start = spans_by_text[text_index].pop().start
            spans_by_text[text_index].append(
                Span(kind, int(start), int(tokens.ends[word_index] - text_start))
            )
        return spans_by_text


def train_tagger(
    labelled_df: DataFrame,
    max_rows: int = 5000,
    steps: int = 60,
    l2_penalty: float = 0.1,
) -> Tagger:
    """Fit a tagger by L2-regularized maximum likelihood on at most `max_rows` rows of `text` and `spans`.

    Each span has a `kind`, a `start` and an `end`. Null texts and incomplete spans are ignored. If the training
    data has no spans, the tagger predicts none.
    """
    sample = hashed_sample(
        labelled_df.select("text", "spans").dropna(subset="text"),
        F.col("text"),
        1.0,
        max_rows,
    )
    tokens = split_words(sample["text"].to_pylist())
    word_labels = _spans_to_labels(tokens, sample["spans"].to_pylist())
    labels = sorted({Label("", False), *word_labels})
    targets = np.array([labels.index(label) for label in word_labels], np.intp)

    feature_counts = Counter(
        feature
        for type_id in tokens.type_of
        for feature in tokens.types[type_id].features
    )
    vocabulary = [
        *tokens.types[-1].features,
        *(feature for feature, count in feature_counts.items() if count > 1),
    ]
    features = {feature: index for index, feature in enumerate(vocabulary)}
    indicators = _build_feature_indicators(tokens, features)
    context_types = [tokens.neighbours(offset) for offset in CONTEXT_OFFSETS]
    flat_indices = [
        (type_ids[:, None] * len(labels) + np.arange(len(labels))).ravel()
        for type_ids in context_types
    ]
    observed_counts = count_transitions(targets, tokens.line_lengths, len(labels))
    emissions = np.zeros((len(CONTEXT_OFFSETS), len(features), len(labels)))
    transitions = np.zeros_like(observed_counts)

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        errors, expected_counts = forward_backward(
            _compute_emission_scores(indicators, context_types, emissions),
            tokens.line_lengths,
            transitions,
        )
        errors[np.arange(len(targets)), targets] -= 1
        type_gradients = np.array(
            [
                np.bincount(indices, errors.ravel(), len(indicators) * len(labels))
                for indices in flat_indices
            ]
        )
        feature_gradients = indicators.T @ type_gradients.reshape(
            len(CONTEXT_OFFSETS), -1, len(labels)
        )
        return (
            feature_gradients + l2_penalty * emissions,
            expected_counts - observed_counts + l2_penalty * transitions,
        )

    if len(labels) > 1:
        # Training is full-batch, so there is little gradient noise to average out.
        descend(
            [emissions, transitions],
            compute_gradients,
            steps,
            rate=0.4,
            momentum=0.6,
            smoothing=0.8,
        )
    return Tagger(
        labels, features, emissions.astype(np.float32), transitions.astype(np.float32)
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a `spans` column with the `kind`, `start`, `end` and `by_pattern` of all PII detected in the full `text`.

    Offsets are in code points and `end` is exclusive. The result includes every pattern match, plus every tagger
    span not contained in a match. Spans are sorted by start, then in `PATTERN_KINDS` order, with tagger spans
    last. Null and empty texts have no spans. Rows are processed independently, so duplicates are preserved and
    other columns may be null. An existing `spans` column is overwritten.
    """

    @F.arrow_udf(
        "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    )
    def detect_pii(texts: pa.Array) -> pa.Array:
        return pa.array(
            (spans for _, spans in _detect_spans(texts, tagger)), pa.list_(SPAN_TYPE)
        )

    return docs.withColumn("spans", detect_pii("text"))


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a placeholder for its kind, e.g. `[EMAIL]`.

    Overlapping spans are merged and take the first span's kind. Null texts and all other content are unchanged.
    """

    @F.arrow_udf("string")
    def redact_pii(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                _redact(*text_and_spans)
                for text_and_spans in _detect_spans(texts, tagger)
            ),
            pa.string(),
            size=len(texts),
        )

    return docs.withColumn("text", redact_pii("text"))


def _detect_spans(
    texts: pa.Array, tagger: Tagger
) -> Iterator[tuple[str | None, list[tuple]]]:
    for chunk_slice in slice_texts_by_bytes(texts, CHUNK_BYTES):
        chunk_texts = texts[chunk_slice].to_pylist()
        for text, tagger_spans in zip(
            chunk_texts, tagger.spans([text or "" for text in chunk_texts])
        ):
            pattern_spans = sorted(
                find_pattern_spans(text or ""),
                key=lambda span: (span.start, PATTERN_KINDS.index(span.kind)),
            )
            starts, max_ends = [span.start for span in pattern_spans], [
                0,
                *accumulate((span.end for span in pattern_spans), max),
            ]
            extra_spans = [
                (*span, False)
                for span in tagger_spans
                if max_ends[bisect_right(starts, span.start)] < span.end
            ]
            yield text, sorted(
                [(*span, True) for span in pattern_spans] + extra_spans,
                key=lambda detection: detection[1],
            )


def _redact(text: str | None, spans: list[tuple]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else text


def _spans_to_labels(
    tokens: TokenizedTexts, spans_by_text: list[list[dict | None] | None]
) -> list[Label]:
    word_labels = [Label("", False)] * len(tokens.starts)
    for text_start, spans in zip(tokens.text_starts, spans_by_text):
        for span in spans or []:
            if span and None not in span.values():
                first_index = int(
                    tokens.ends.searchsorted(text_start + span["start"], "right")
                )
                for word_index in range(
                    first_index, tokens.starts.searchsorted(text_start + span["end"])
                ):
                    word_labels[word_index] = Label(
                        span["kind"], word_index > first_index
                    )
    return word_labels


def _build_feature_indicators(
    tokens: TokenizedTexts, features: dict[str, int]
) -> np.ndarray:
    """Build a binary matrix with one row per word type and one column per feature."""
    indicators = np.zeros((len(tokens.types), len(features)), np.float32)
    for row, word_type in zip(indicators, tokens.types):
        row[
            [features[feature] for feature in word_type.features if feature in features]
        ] = 1
    return indicators


def _compute_emission_scores(
    indicators: np.ndarray, context_types: list[np.ndarray], emissions: np.ndarray
) -> np.ndarray:
    return sum(
        type_scores.take(type_ids, axis=0)
        for type_scores, type_ids in zip(indicators @ emissions, context_types)
    )
