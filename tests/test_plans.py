"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from editlife.catalog import ANALYSES
from editlife.plans.content.reverts import identity_reverts
from editlife.plans.history.edits import read_history
from editlife.plans.ingest.conversion import select_accepted, parse_files
from editlife.plans.scoring.scores import (
    contributor_scores,
    rank_by_total,
    compute_stage_counts,
)
from editlife.session import session_settings
from editlife.sources.dumps import (
    build_page_chunks,
    build_page_documents,
    read_dump_lines,
)
from editlife.sources.tables import read_histories, read_table, table_path
from tests.made_up_wiki import HOT_PAGE_ID


@pytest.fixture
def plan_of(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda df: df._jdf.queryExecution().executedPlan().toString()


def extract_read_schemas(plan):
    return re.findall(r"ReadSchema: (.*)", plan)


def test_scoring_uses_one_scan_and_two_shuffles(spark, tiny_data, plan_of):
    plan = plan_of(contributor_scores(read_histories(spark, tiny_data, text=True)))
    (schema,) = extract_read_schemas(plan)
    assert "text" not in schema and "title" not in schema
    assert "EqualTo(ns,0)" in plan and "partial_sum" in plan
    assert plan.count("Exchange") == 2 and plan.count("Window [") == 1


def test_stage_counts_use_one_scan_and_prune_text_column(spark, tiny_data, plan_of):
    (schema,) = extract_read_schemas(
        plan_of(compute_stage_counts(read_histories(spark, tiny_data, text=True)))
    )
    assert "text" not in schema


@pytest.mark.parametrize(
    "name",
    [
        "monthly_activity",
        "page_stability",
        "scores_by_parent_link",
        "replacement_graph",
    ],
)
def test_analyses_prune_unused_text_column(spark, tiny_data, plan_of, name):
    schemas = extract_read_schemas(
        plan_of(ANALYSES[name](read_history(spark, tiny_data, text=True)))
    )
    assert schemas and not any("text" in schema for schema in schemas)


@pytest.mark.parametrize(
    "name", ["scores_until_other_editor", "page_stability", "page_relative_scores"]
)
def test_regular_pages_are_scanned_and_shuffled_once_under_skew(
    hot_spark, odd_data, plan_of, name
):
    plan = plan_of(ANALYSES[name](read_history(hot_spark, odd_data)))
    assert (
        plan.count("page_histories") == 1 and f"Not(EqualTo(id,{HOT_PAGE_ID}))" in plan
    )
    regular_plan, _, hot_plan = plan.partition("Union")[2].partition("page_histories")
    page_shuffle_pattern = r"Exchange hashpartitioning\(page_id#\w+, \d+\).*\n(.*)"
    assert (
        regular_plan.count("Exchange")
        == len(re.findall(page_shuffle_pattern, regular_plan))
        == 1
    )
    assert all(
        "partial_" in child_node
        for child_node in re.findall(page_shuffle_pattern, hot_plan)
    ), "a hot page may meet only as partial totals"


def test_global_ranking_avoids_single_partition(spark, tiny_data, plan_of):
    plan = plan_of(rank_by_total(contributor_scores(read_histories(spark, tiny_data))))
    assert "SinglePartition" not in plan and "NestedLoop" not in plan


def test_revert_detection_reads_digests_instead_of_text(spark, tiny_data, plan_of):
    (schema,) = extract_read_schemas(
        plan_of(identity_reverts(read_history(spark, tiny_data, text=True)))
    )
    assert "digest" in schema and "text" not in schema


def test_complete_dump_pages_are_not_shuffled(spark, tiny_data, plan_of):
    chunks = build_page_chunks(
        read_dump_lines(spark, table_path(tiny_data, "dump_lines"))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(build_page_documents(chunks))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "NOT is_whole" in plan.partition("Exchange hashpartitioning")[2]


def test_xml_is_parsed_once_inside_the_jvm(spark, tiny_data, plan_of):
    plan = plan_of(
        select_accepted(parse_files(read_table(spark, tiny_data, "page_files")))
    )
    assert plan.count("XmlToStructs") + plan.count("from_xml") == 1
    assert "Python" not in plan and "Exchange" not in plan
