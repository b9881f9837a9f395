"""Test the physical plan properties that determine whether jobs scale to large tables."""

import pytest

from tradeloom.operators import (
    documents,
    envelopes,
    messages,
    positions,
    quality,
    runs,
    shredding,
)
from tradeloom.operators.reports import current_reports
from tradeloom.plans import documents as document_plans
from tradeloom.plans import messages as message_plans
from tradeloom.plans import raw_table as raw_table_plans
from tradeloom.plans import runs as run_plans
from tradeloom.session import tuned
from tradeloom.sources.dataset import Dataset
from tradeloom.streaming.derived import DerivedTableDefinition


@pytest.fixture
def data(spark, dataset):
    return Dataset(spark, dataset("sf0.01").folder)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        limit_keys = [
            "spark.sql.debug.maxToStringFields",
            "spark.sql.maxMetadataStringLength",
        ]
        full_plan_conf = dict.fromkeys(limit_keys, "999")
        with tuned(spark, full_plan_conf):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "operator",
    [
        messages.accepted_messages,
        documents.event_summary,
        shredding.leg_table,
        shredding.party_table,
    ],
)
def test_row_wise_operators_parse_once_and_do_not_shuffle(data, plan_of, operator):
    plan = plan_of(operator(data.table("trades_stream")))
    assert plan.count("read_xml_batches(") == 1 and plan.count("parseJson") <= 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "operator", [documents.party_pivot, lambda df: current_reports(df, [])]
)
def test_partial_aggregation_precedes_single_shuffle(data, plan_of, operator):
    post_shuffle, pre_shuffle = plan_of(operator(data.table("trades_stream"))).split(
        "Exchange"
    )
    assert "partial_" in pre_shuffle and "trade_msg" not in post_shuffle


def test_scan_prunes_unused_columns(data, plan_of):
    plan = plan_of(quality.profile_field_quality(data.table("trades_stream")))
    assert "ReadSchema: struct<trade_msg:string>" in plan


def test_json_is_parsed_once_despite_filters_on_its_values(data, plan_of):
    invalid_df = envelopes.faulty_envelopes(data.table("topic_records"))
    derived_df = DerivedTableDefinition(required=["usi", "party1"]).apply(
        data.table("stored_messages")
    )
    assert (
        plan_of(invalid_df).count("from_json(StructField(items,ArrayType(Variant") == 1
    )
    assert plan_of(derived_df).count("StructField(usi,") == 1
    # The unlimited-depth JSON check, used only for rejected or long strings, also appears just once.
    assert [
        plan_of(df).count("maxNestingDepth") for df in (invalid_df, derived_df)
    ] == [1, 1]


def test_two_document_extractions_share_one_python_stage(spark, data, plan_of):
    assert (
        plan_of(document_plans.sql_functions(spark, data.folder)).count(
            "ArrowEvalPython"
        )
        == 1
    )
    assert (
        plan_of(quality.find_party_role_mismatches(data.documents())).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_sql_conversions_share_one_udf_call_without_copying_document(
    spark, data, plan_of
):
    plan = plan_of(document_plans.sql_functions(spark, data.folder))
    [python_stage] = [line for line in plan.splitlines() if "ArrowEvalPython" in line]
    assert python_stage.count("(trade_msg") == 1 and "map<string,variant>" not in plan


def test_party_role_comparison_uses_one_udf_call_and_no_shuffle(data, plan_of):
    plan = plan_of(quality.find_party_role_mismatches(data.table("trades_stream")))
    assert plan.count("read_xml_batch") == 1 and "Exchange" not in plan


def test_sort_with_row_numbers_does_not_materialize_input(spark, data, plan_of):
    plan = plan_of(message_plans.messages_newest_first(spark, data.folder))
    assert (
        "FileScan parquet" in plan
        and "ExistingRDD" not in plan
        and plan.count("Exchange") == 1
    )
    # Range partitioning would scan the whole table again to compute partition bounds.
    assert "rangepartitioning" not in plan


def test_offset_deduplication_does_not_shuffle_unique_records(data, plan_of):
    plan = plan_of(positions.deduplicate_by_offset(data.table("topic_records")))
    unique_records_plan, _ = plan.split("FileScan", 1)
    assert "LeftAnti" in unique_records_plan and "Exchange" not in unique_records_plan


def test_filters_and_limits_are_pushed_down(spark, data, plan_of):
    history_plan = plan_of(run_plans.run_history(spark, data.folder))
    assert (
        "GreaterThanOrEqual(scheduled_time" in history_plan
        and "10, Partial" in history_plan
    )
    assert "In(row_id" in plan_of(raw_table_plans.latest_messages(spark, data.folder))


def test_as_of_join_avoids_cross_join_and_single_partition(data, plan_of):
    plan = plan_of(runs.compute_refresh_lag(data.table("task_runs")))
    assert not any(
        name in plan for name in ("NestedLoop", "Cartesian", "SinglePartition")
    )


def test_table_with_enough_splits_is_not_repartitioned(spark, data, plan_of):
    with tuned(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert "Exchange" not in plan_of(data.documents())
