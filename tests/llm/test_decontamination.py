import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from queuecast.llm.decontamination.leaks import drop_contaminated, find_leaks
from queuecast.llm.decontamination.windows import (
    WINDOW_SIZES,
    block_keys,
    window_fingerprints,
    with_fingerprint,
)
from queuecast.storage.scratch import materialize
from tests.helpers import get_physical_plan, values
from tests.llm.corpus import generate_text, table

ITEM_SCHEMA = "item_id long, text string"


def test_window_fingerprints_match_bitwise_majority(spark):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 75)
    windows_df = window_fingerprints(
        table(spark, [(hashes.tolist(),), ([],)], "words array<long>"), WINDOW_SIZES, 3
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    assert set(values(windows_df, "start", "size", "fingerprint")) == {
        (
            start,
            size,
            np.packbits(bits[start : start + size].mean(axis=0) > 0.5).view(np.int64)[
                0
            ],
        )
        for size in WINDOW_SIZES
        for start in range(0, len(hashes) - size + 1, 3)
    }


@pytest.mark.parametrize("radius", [1, 7, 10])
def test_fingerprints_within_radius_share_a_block_key(spark, radius):
    rng = np.random.default_rng(radius)
    bit_flips = [
        np.arange(radius) * 64 // radius,
        *(rng.choice(64, radius, replace=False) for _ in range(3000)),
    ]
    masks = np.array(
        [sum(1 << int(bit) for bit in bits) for bits in bit_flips], np.uint64
    ).view(np.int64)
    masks_df = table(
        spark, [(mask, 11) for mask in masks.tolist()], "mask long, size int"
    )
    index_df = masks_df.withColumn("fingerprint", F.xxhash64("mask")).withColumn(
        "indexed", block_keys(radius, True)
    )
    probe_df = index_df.withColumn("fingerprint", F.expr("fingerprint ^ mask"))
    assert probe_df.where(~F.arrays_overlap("indexed", block_keys(radius))).count() == 0


def test_finds_leaks_at_any_offset_without_false_positives(spark):
    items = {
        length: generate_text(f"item {length}", length)
        for length in (6, 7, 13, 14, 18, 33, 46, 150)
    }
    docs, expected = [], set()
    for length, item in items.items():
        for offset in range(5):
            docs.append(
                (
                    10 * length + offset,
                    f"{generate_text(offset, offset)} {item} {generate_text('tail', 9 * (offset % 2))}",
                )
            )
            expected.add((10 * length + offset, length, 1.0, offset, offset + length))
    edited = items[150].split()
    edited[75] = "changed"
    docs += [
        (1, items[33].upper().replace(" ", "!!\n")),
        (1, items[33].upper().replace(" ", "!!\n")),
        (2, " ".join(edited)),
        (3, f"{generate_text('long', 50_000)} {items[14]} {items[14]}"),
        (4, " ".join(reversed(items[46].split()))),
        (5, " ".join(edited[:70])),
        (6, None),
        (7, ""),
        (8, "too short to count"),
        (None, items[18]),
    ]
    expected |= {
        (1, 33, 1.0, 0, 33),
        (2, 150, 141 / 146, 0, 150),
        (3, 14, 1.0, 50_000, 50_014),
    }
    benchmark = [
        *items.items(),
        (14, items[14]),
        (900, None),
        (901, "too short to count"),
        (None, generate_text("tail", 9)),
    ]
    clashing = "words start key size wording"
    leaks_df = find_leaks(
        table(spark, docs, clashing=f"{clashing} item_id"),
        table(spark, benchmark, ITEM_SCHEMA, clashing),
    )
    assert sorted(values(leaks_df.drop("distance"))) == sorted(expected)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(leaks_df)
    )


def test_shared_instructions_are_downweighted_with_a_chunked_index(spark):
    instructions = generate_text("instructions", 21)
    benchmark = [
        (item_id, f"{instructions} {generate_text(item_id, 3)}") for item_id in range(6)
    ]
    docs_df = table(
        spark,
        [(1, f"{instructions} and something else"), (2, benchmark[4][1]), (3, None)],
        clashing="words",
    )
    clean_df = drop_contaminated(
        docs_df, table(spark, benchmark, ITEM_SCHEMA), max_index_rows=2500
    )
    assert sorted(values(clean_df, "doc_id", "words")) == [(1, "extra"), (3, "extra")]


def test_edited_copies_match_brute_force_broadcasting_one_index_chunk_at_a_time(
    spark, monkeypatch
):
    def get_shingles(words: list[str]) -> set[tuple[str, ...]]:
        return set(zip(*(words[shift:] for shift in range(5))))

    items = {i: generate_text(f"item {i}", 36).split() for i in range(90)}
    docs = []
    expected = {}
    for i, words in items.items():
        position = i % len(words)
        edited = [*words[:position], *["changed"][: i % 3], *words[position + 1 :]]
        docs.append(
            (
                i,
                " ".join(
                    [generate_text(i, 3 + i % 5), *edited, generate_text("tail", 6)]
                ),
            )
        )
        expected[i, i] = len(get_shingles(words) & get_shingles(edited)) / len(
            get_shingles(words)
        )

    broadcast_counts = []

    def materialize_spy(df, purpose):
        broadcast_counts.append(
            df._jdf.queryExecution().analyzed().toString().count("strategy=broadcast")
        )
        return materialize(df, purpose)

    monkeypatch.setattr(
        "queuecast.llm.decontamination.leaks.materialize", materialize_spy
    )
    benchmark_df = table(
        spark, [(i, " ".join(words)) for i, words in items.items()], ITEM_SCHEMA
    )
    leaks = values(
        find_leaks(table(spark, docs), benchmark_df, max_index_rows=20_000),
        "doc_id",
        "item_id",
        "similarity",
    )
    assert 0.95 * len(expected) <= len(leaks) <= len(expected)
    assert all(
        similarity == expected[doc_id, item_id] for doc_id, item_id, similarity in leaks
    )
    assert max(broadcast_counts) == 1 < sum(broadcast_counts)


def assert_equal_to_brute_force(
    spark, docs: list[list[str]], items: list[list[str]], at_least: int, **kwargs
):
    def get_shingles(words: list[str]) -> list[tuple[str, ...]]:
        return list(zip(*(words[shift:] for shift in range(5))))

    shingles_by_item = [set(get_shingles(item)) for item in items]
    similarities = {}
    spans = {}
    frequency = Counter(
        shingle for item_shingles in shingles_by_item for shingle in item_shingles
    )
    for doc_id, doc_shingles in enumerate(map(get_shingles, docs)):
        for item_id, item_shingles in enumerate(shingles_by_item):
            matched = item_shingles.intersection(doc_shingles)
            if (
                similarity := sum(1 / frequency[s] for s in matched)
                / sum(1 / frequency[s] for s in item_shingles)
            ) >= 0.8:
                starts = [
                    start
                    for start, s in enumerate(doc_shingles)
                    if s in matched and matched <= set(doc_shingles[start:])
                ]
                candidate_spans = [
                    (start, max(doc_shingles.index(s, start) for s in matched) + 5)
                    for start in starts
                ]
                similarities[doc_id, item_id] = similarity
                spans[doc_id, item_id] = min(
                    candidate_spans, key=lambda span: span[1] - span[0]
                )

    doc_rows, item_rows = (
        list(enumerate(map(" ".join, texts))) for texts in (docs, items)
    )
    leaks = find_leaks(
        table(spark, doc_rows), table(spark, item_rows, ITEM_SCHEMA), **kwargs
    ).collect()
    actual_count = len(leaks)
    expected_count = len(spans)
    assert actual_count == expected_count >= at_least
    assert {leak[:2]: leak.similarity for leak in leaks} == pytest.approx(similarities)
    assert {leak[:2]: (leak.word_start, leak.word_end) for leak in leaks} == spans
    return leaks


def test_finds_all_truncated_and_reworded_copies(spark):
    # The benchmark items and their modified copies are synthetic.
    items = [
        generate_text(f"item {length}", length).split() for length in range(15, 90)
    ]
    docs = []
    for i, words in enumerate(items):
        filler = generate_text(i, i % 7).split()
        truncated_len = round(0.87 * len(words))
        position = i % (len(words) - 3)
        reworded = [
            *words[:position],
            "three",
            "other",
            "words",
            *words[position + 3 :],
        ]
        docs += [
            filler + words[:truncated_len],
            words[-truncated_len:] + filler,
            words[:truncated_len],
            filler + reworded + filler,
        ]
    assert_equal_to_brute_force(
        spark, docs, items, at_least=250, radius=None, max_index_rows=2000
    )


def test_finds_question_without_shared_instructions_outside_hamming_radius(spark):
    items = [
        f"{generate_text('instructions', 40)} {generate_text(i, 20)}".split()
        for i in range(60)
    ]
    leaks = assert_equal_to_brute_force(
        spark, [items[0], items[1][-23:], items[2][:45]], items, at_least=2
    )
    assert {leak.doc_id: leak.distance for leak in leaks} == {0: 0, 1: None}


def test_finds_all_copies_with_inserted_words(spark):
    # The benchmark items and their copies with insertions are synthetic.
    items = [
        generate_text(f"item {length}", length).split() for length in range(25, 75)
    ]
    docs = []
    for i, words in enumerate(items):
        filler = generate_text(i, i % 7).split()
        position = 1 + 7 * i % (len(words) - 1)
        for count in (1, 2, 4, 15, 300):
            docs.append(
                filler
                + words[:position]
                + generate_text("inserted", count).split()
                + words[position:]
                + filler
            )
        docs.append(words[:8] + docs[-3] + docs[-4] + words[-8:])
    assert_equal_to_brute_force(spark, docs, items, at_least=len(docs))


def test_texts_sharing_a_doc_id_are_scored_separately(spark):
    words = generate_text("item", 40).split()
    partial_copies_df = table(
        spark, [(1, " ".join(words[:24])), (1, " ".join(words[16:]))]
    )
    assert (
        find_leaks(
            partial_copies_df, table(spark, [(1, " ".join(words))], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_empty_input_returns_no_leaks(spark):
    rows = [(1, generate_text(1, 6))]
    assert find_leaks(table(spark, rows), table(spark, [], ITEM_SCHEMA)).collect() == []
    assert find_leaks(table(spark, []), table(spark, rows, ITEM_SCHEMA)).collect() == []


@pytest.mark.parametrize("size", [4, 5, 13])
def test_short_window_fingerprints_match_bitwise_majority(spark, size):
    hashes = np.random.default_rng(size).integers(-(2**63), 2**63, 20)
    windows_df = with_fingerprint(
        table(spark, [(hashes.tolist(), 2)], "words array<long>, start int"), size
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    assert (
        values(windows_df, "fingerprint")
        == np.packbits(bits[2 : 2 + size].mean(axis=0) > 0.5).view(np.int64).tolist()
    )


def test_drops_only_candidates_from_hamming_blocking(spark, monkeypatch):
    radii = []

    def make_disjoint_block_keys(radius, with_neighbours=False):
        radii.append(radius)
        return F.array(F.lit(len(radii)))

    rows = [(1, generate_text("item", 12))]
    docs_df = table(spark, rows)
    benchmark_df = table(spark, rows, ITEM_SCHEMA)
    assert values(drop_contaminated(docs_df, benchmark_df), "doc_id") == []
    monkeypatch.setattr(
        "queuecast.llm.decontamination.leaks.block_keys", make_disjoint_block_keys
    )
    assert values(drop_contaminated(docs_df, benchmark_df, radius=7), "doc_id") == [1]
    assert 7 in radii
