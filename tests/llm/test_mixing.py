from collections import Counter
from random import Random

import numpy as np
import pytest

from queuecast.llm.mixing import (
    compute_capped_targets,
    sample_mix,
    measure_documents,
    mix_sources,
    plan_mix,
    report_mix,
    compute_shard_allocation,
)
from tests.helpers import values
from tests.llm.corpus import generate_text, table

DOC_SCHEMA = "doc_id long, text string, source string"


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    assert compute_capped_targets([100, 100, 200], [5, 2, 1], 3) == [250, 100, 50]
    assert compute_capped_targets([10, 200, 790], [5, 2, 1], 3) == [30, 600, 370]
    assert compute_capped_targets([0, 50, 50], [5, 0, 1], 3) == [0, 0, 100]
    assert compute_capped_targets([10, 90], [1, 0], 3) == [30, 0]


def test_shard_allocations_are_disjoint_and_balanced():
    quotas = np.array([700, 0, 1, 250, 52])
    offsets, counts = map(
        np.array,
        zip(
            *(
                compute_shard_allocation(quotas, 13, shard, seed=5)
                for shard in range(13)
            )
        ),
    )
    assert (counts.sum(axis=0) == quotas).all() and (
        offsets == counts.cumsum(axis=0) - counts
    ).all()
    assert set(counts.sum(axis=1)) == {77, 78}


def test_shard_counts_match_hypergeometric_mean_and_variance():
    counts = [
        compute_shard_allocation(np.array([300, 700]), 5, 3, seed)[1][0]
        for seed in range(1500)
    ]
    assert np.mean(counts) == pytest.approx(60, abs=0.5)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


def test_mix_meets_targets_regardless_of_row_order(spark):
    rng = Random(0)
    doc_counts = {"Z": 6, "a": 200, "～": 60, "😀": 90, None: 40}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (i, generate_text(i, rng.randint(1, 80)), source)
        for i, source in enumerate(sources)
    ]
    rows += [
        rows[20],
        (None, "no\tid", "a"),
        (-1, None, "a"),
        (-2, " ", "Z"),
        (-3, generate_text("long", 9000), "a"),
    ]
    docs_df = table(spark, rows, DOC_SCHEMA, "key size shard block row")
    doc_sizes_df = measure_documents(docs_df)
    plan = plan_mix(doc_sizes_df, (5, 2, 1), shards=4, block_words=400)
    report = (
        report_mix(doc_sizes_df, plan)
        .toPandas()
        .fillna({"source": "null", "doc_id": -9})
    )

    assert sorted(report["size"]) == sorted(
        len((text or "").split()) for _, text, _ in rows
    )
    assert (report["taken"] <= 3 * report["size"]).all()
    by_source = report.groupby("source").agg(
        {"size": "sum", "taken": "sum", "source_size": "max", "target": "max"}
    )
    assert (by_source["size"] == by_source["source_size"]).all()
    capped = by_source.loc[["Z", "😀", "null"]]
    assert list(capped["taken"]) == list(capped["target"]) == list(3 * capped["size"])
    remaining_budget = report["size"].sum() - capped["target"].sum()
    np.testing.assert_allclose(
        by_source.loc[["a", "～"], "target"],
        [remaining_budget * 2 / 3, remaining_budget / 3],
    )
    np.testing.assert_allclose(by_source["taken"], by_source["target"], rtol=0.02)

    mixed_df = sample_mix(docs_df, plan)
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    sampled_rows = values(mixed_df, "doc_id", "text", "shard", "epoch")
    word_counts = Counter()
    for doc_id, text, _, _ in sampled_rows:
        word_counts[-9 if doc_id is None else doc_id] += len(text.split())
    assert dict(word_counts) == dict(
        report[report["taken"] > 0].groupby("doc_id")["taken"].sum()
    )
    assert {shard for _, _, shard, _ in sampled_rows} == {0, 1, 2, 3}
    rerun_df = mix_sources(
        table(spark, rows[::-1], DOC_SCHEMA).coalesce(1),
        (5, 2, 1),
        shards=4,
        block_words=400,
    )
    assert values(rerun_df, "doc_id", "text", "shard", "epoch") == sampled_rows


def test_excludes_unweighted_and_empty_sources(spark):
    rows = [(1, "one two", "kept"), (2, "three four", "unnamed"), (3, None, "blank")]
    assert values(
        mix_sources(table(spark, rows, DOC_SCHEMA), {"kept": 1, "blank": 9}), "doc_id"
    ) == [1, 1]


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(table(spark, [], DOC_SCHEMA), (5, 2, 1)).collect() == []
