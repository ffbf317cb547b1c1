"""Test the physical plans that jobs rely on at scale, with automatic broadcasts disabled to simulate large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from queuecast.jobs import JOBS
from queuecast.operators.partitions import prepare_for_skew_join
from queuecast.plans.features.splits import load_queue_examples
from tests.helpers import get_physical_plan, session_settings


@pytest.fixture(autouse=True)
def large_inputs(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_report_scan_uses_partial_aggregation_column_pruning_and_predicate_pushdown(
    spark, sample_dir
):
    plan = get_physical_plan(
        load_queue_examples(spark, sample_dir).filter("queue_id = 3")
    )
    assert extract_operators(plan).index("HashAggregate") < extract_operators(
        plan
    ).index("Exchange")
    assert "received_at" not in plan
    assert "EqualTo(queue_id,3)" in plan


@pytest.mark.parametrize("name", ["worst_misses", "future_features"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_physical_plan(JOBS[name](spark, sample_dir)),
    )


def test_market_shuffle_partitions_by_market_and_date(spark, sample_dir):
    plan = get_physical_plan(load_queue_examples(spark, sample_dir))
    call_shuffles = re.findall(
        r"Exchange\nInput .*queue_id.*\nArguments: hashpartitioning\((.*), \d+\)", plan
    )
    assert [re.sub(r"#\w+", "", keys) for keys in call_shuffles] == [
        "queue_id, date",
        "market_id, date",
        "queue_id",
    ]


def test_lookup_join_splits_skewed_partition(spark):
    skewed_df = spark.range(30_000, numPartitions=6).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 500)")
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = skewed_df.join(
            prepare_for_skew_join(skewed_df.groupBy("key").count()), "key"
        )
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)
