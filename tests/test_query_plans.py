"""Test the physical plan properties needed at scale: pushdown, shuffle counts and skew handling."""

import re

import pytest
from pyspark.sql import DataFrame

from vouchline.operators.awards import compute_earned_credits, sum_points_by_referrer
from vouchline.operators.eligibility import (
    evaluate_trials,
    join_subscription_attributes,
)
from vouchline.operators.relational import lookup_join
from vouchline.plans.program import Program
from vouchline.session import changed_settings
from vouchline.sources.scratch import materialize


@pytest.fixture
def program(spark, small_dir):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield Program.open(spark, small_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_order_filter_is_pushed_down_and_json_is_parsed_once(program, plan_of):
    plan = plan_of(program.trials)
    assert "EqualTo(funnel_id,100)" in plan
    assert plan.count("from_json(StructField(value,") == 1


def test_skewed_email_is_partially_deduplicated_before_shuffle(program, plan_of):
    assert "row_number(), 1, Partial" in plan_of(program.trials)


def test_verdicts_scan_each_source_once_with_pushdown_and_column_pruning(
    program, plan_of
):
    plan = plan_of(program.verdicts.select("referrer_id", "rejection_reason"))
    assert len(re.findall(r"^ReadSchema", plan, re.MULTILINE)) == 6
    assert "EqualTo(status,paid)" in plan and "GreaterThan(subtotal,40.00)" in plan
    assert "synced_at" not in plan
    assert not re.search(r"\) Exchange\nInput.*\bjson#", plan)


def test_persisted_verdicts_shuffle_raw_payload_once(program, plan_of):
    plan = plan_of(
        evaluate_trials(materialize(program.trials), program.billed_subscriptions)
    )
    shuffles = re.findall(r"\) Exchange\nInput(.*)\nArguments: (.*)", plan)
    assert sum("json#" in columns for columns, _ in shuffles) == 1
    assert sum("product#" not in keys for _, keys in shuffles) == 9


def test_join_key_is_salted_for_unmatched_trials(program, plan_of):
    cancellations_df = program.sources.history.selectExpr(
        "id AS billing_subscription_id", "canceled_at"
    )
    salted_key_pattern = "hashpartitioning.*billing_subscription_id.*id_tracking_order"
    assert re.search(
        salted_key_pattern,
        plan_of(join_subscription_attributes(program.verdicts, cancellations_df)),
    )


def test_credits_avoid_nested_loop_joins_and_python_udfs(program, plan_of):
    plan = plan_of(
        compute_earned_credits(
            sum_points_by_referrer(program.awards), program.sources.tiers
        )
    )
    assert not re.search("NestedLoop|Cartesian|Python|SinglePartition", plan)


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_skew_join_optimization_applies_to_aggregated_lookup(
    spark, program, plan_of, hot_key
):
    skewed_df = spark.range(0, 90_000, numPartitions=6).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "md5(CAST(id AS STRING)) AS detail"
    )
    lookup_df = spark.range(90_000).selectExpr("id DIV 2 AS key").groupBy("key").count()
    small_scale_conf = {
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with changed_settings(spark, small_scale_conf):
        joined_df = (
            lookup_join(skewed_df, lookup_df, "key")
            .groupBy("key")
            .agg({"detail": "max", "count": "sum"})
        )
        assert len(joined_df.collect()) == 60_001
        assert "skew=true" in plan_of(joined_df)
