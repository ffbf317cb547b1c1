import hashlib
import os
from collections import defaultdict
from random import Random

import numpy as np
import pandas as pd
import pytest

from queuecast.llm.queries import repeated_passages
from queuecast.llm.repeats.factors import longest_previous_factors, sort_suffixes
from queuecast.llm.repeats.removal import remove_repeats
from tests.helpers import get_physical_plan, session_settings, values
from tests.llm.corpus import generate_text, table


def reference_remove_repeats(
    rows: list[tuple], length: int, keep_first: bool
) -> list[tuple]:
    """Remove repeats by brute force, indexing every occurrence of each `length`-byte substring."""
    contents = [(text or "").encode() for _, text in rows]
    occurrences_by_substring = defaultdict(list)
    for row_index, ((doc_id, _), content) in enumerate(zip(rows, contents)):
        for start in range(len(content) - length + 1):
            occurrences_by_substring[content[start : start + length]].append(
                ((doc_id is not None, doc_id or 0, start), row_index)
            )
    removal_masks = [np.zeros(len(content), bool) for content in contents]
    for occurrences in filter(
        lambda occurrences: len(occurrences) > 1, occurrences_by_substring.values()
    ):
        first_position = min(occurrences)[0]
        for position, row_index in occurrences:
            removal_masks[row_index][position[-1] : position[-1] + length] |= (
                not keep_first or position > first_position
            )
    results = []
    for (doc_id, _), content, mask in zip(rows, contents, removal_masks):
        spans = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        retained_bytes = np.frombuffer(content, np.uint8)[~mask].tobytes()
        results.append((doc_id, len(content), list(map(tuple, spans)), retained_bytes))
    return results


def make_overlapping_rows(length: int) -> list[tuple]:
    """Build rows with shared passages, periodic text, and repeats one byte shorter than `length`."""
    rng = Random(length)
    passage = generate_text("passage", 400).replace("o", "ö")
    rows = []
    for doc_id in range(40):
        starts = [rng.randrange(len(passage)) for _ in range(3)]
        fragments = [
            passage[start : start + rng.randint(length // 2, 2 * length)]
            for start in starts
        ]
        rows.append((doc_id, generate_text(doc_id, 40).join(fragments)))
    at_threshold, below_threshold, duplicate_text = (
        generate_text(seed, 200)[:size]
        for seed, size in (("a", length), ("b", length - 1), ("c", 300))
    )
    return rows + [
        (None, passage[:300]),
        (50, f"X{at_threshold}Y{below_threshold}Z"),
        (51, at_threshold),
        (52, below_threshold),
        (53, "Z" + below_threshold),
        (54, "q" * (length + 1)),
        (55, "w" * length),
        (56, "xyz" * 900),
        (57, duplicate_text),
        (57, duplicate_text),
        (57, generate_text("same id, other text", 90)),
        (58, None),
        (59, ""),
        (60, generate_text("long", 15_000) * 2),
    ]


def test_longest_previous_factors_match_brute_force():
    text = bytes(Random(0).choices(b"\x00\x00a\xff", k=300))
    depth = 12
    substrings = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(text, np.uint8), np.arange(len(substrings)), depth
    )
    assert [substrings[start] for start in suffix_array] == sorted(substrings)
    expected = [
        max(
            len(os.path.commonprefix([substrings[start], previous]))
            for previous in [b"", *substrings[:start]]
        )
        for start in suffix_array
    ]
    assert list(longest_previous_factors(suffix_array, lcp)) == expected
    assert list(longest_previous_factors(suffix_array, lcp, floor=6)) == [
        length * (length >= 6) for length in expected
    ]


@pytest.mark.parametrize(
    ("length", "keep_first", "max_bucket"),
    [(200, True, 2048), (200, False, 4), (30, True, 4)],
)
def test_remove_repeats_matches_brute_force(spark, length, keep_first, max_bucket):
    rows = make_overlapping_rows(length)
    deduplicated_df = remove_repeats(
        table(spark, rows, clashing="content start variant ranges"),
        length,
        keep_first,
        max_bucket,
    )
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(retained_bytes))
        for doc_id, size, spans, retained_bytes in values(deduplicated_df)
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_remove_repeats(rows, length, keep_first), key=repr
    )


def test_sample_report_matches_brute_force_and_shuffles_text_once(spark, sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report_df = repeated_passages(spark, sample_dir)
        assert sorted(report_df.collect()) == [
            (
                doc_id,
                size,
                size - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
            for doc_id, size, spans, retained_bytes in sorted(
                reference_remove_repeats(
                    list(zip(docs["doc_id"], docs["text"])), 200, False
                )
            )
        ]
    reused_exchanges = [
        node
        for node in get_physical_plan(report_df).split("\n\n")
        if ") ReusedExchange" in node
    ]
    assert any("variant" in node and "content" in node for node in reused_exchanges)


def test_removed_spans_can_extend_to_utf8_character_boundaries(spark):
    # In UTF-8, the characters before the shared text have the same last byte, and those after it the same first three.
    shared_text = generate_text("shared", 10)
    docs_df = table(
        spark,
        [
            (1, f"aé{shared_text}😀b"),
            (2, f"c©{shared_text}😁d"),
            (3, f"©{shared_text}😂"),
            (4, "ü"),
            (5, None),
        ],
    )
    assert (
        dict(values(remove_repeats(docs_df, 30), "doc_id", "kept"))[2] == b"c\xc2\x81d"
    )
    texts_df = remove_repeats(docs_df, 30, whole_characters=True).selectExpr(
        "doc_id", "string(kept)"
    )
    assert dict(values(texts_df)) == {
        1: f"aé{shared_text}😀b",
        2: "cd",
        3: "",
        4: "ü",
        5: "",
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(table(spark, [])).collect() == []
