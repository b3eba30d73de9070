"""Approximate aggregations and samples match exact results within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from editlife.plans.dashboard import distributions
from editlife.plans.scoring.scores import contributor_scores
from editlife.plans.store import estimates, queries
from editlife.sources.tables import read_histories
from tests.comparing import assert_same_rows, fetch_statement_rows


@pytest.fixture(params=["odd_data", "small_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def crowd(spark):
    """300,000 single-edit pages across two months: a third by one bot, nearly all the rest by unique contributors."""
    username = (
        F.when(F.col("id") % 3 == 0, "bot")
        .when(F.col("id") % 100 == 1, "helper")
        .otherwise(F.col("id").cast("string"))
    )
    revision = F.struct(
        "id",
        F.lit(None).cast("long").alias("parentid"),
        F.timestamp_seconds(F.col("id") % 2 * 40 * 86400).alias("timestamp"),
        F.struct(
            F.lit(None).cast("string").alias("ip"), username.alias("username")
        ).alias("contributor"),
    )
    return spark.range(300_000).select(
        "id",
        F.lit(0).alias("ns"),
        F.lit("").alias("title"),
        F.array(revision).alias("revision"),
    )


def assert_close(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_store_size(spark, data):
    revisions = fetch_statement_rows(data, "export_working_revisions")
    distinct_counts = [
        len({row[name] for row in revisions} - {None})
        for name in ["revision_id", "page_id", "contributor"]
    ]
    for estimate, exact in zip(
        queries.approx_counts(spark, data).first(),
        [len(revisions), *distinct_counts],
        strict=True,
    ):
        assert_close(estimate, exact)


def test_active_contributors(spark, data):
    contributors = defaultdict(set)
    for row in fetch_statement_rows(data, "export_working_revisions"):
        if row["start_epoch"] is not None and row["contributor"] is not None:
            edited_at = datetime.fromtimestamp(row["start_epoch"], timezone.utc)
            contributors[edited_at.year * 12 + edited_at.month - 1].add(
                row["contributor"]
            )
    actual = {
        row.month: row
        for row in queries.approx_active_contributors(spark, data).collect()
    }
    assert len(actual) == len(contributors)
    for month in contributors:
        row = actual[f"{month // 12}-{month % 12 + 1:02d}"]
        assert_close(row.contributors, len(contributors[month]))
        assert_close(
            row.contributors_12m,
            len(set().union(*(contributors.get(month - lag, ()) for lag in range(12)))),
        )


def test_lifetime_quantiles(spark, data):
    lifetimes = defaultdict(list)
    for row in fetch_statement_rows(data, "clean_edits"):
        if not row["is_live"]:
            lifetimes[row["started_at"].year, row["is_registered"]].append(row["life"])
    actual = queries.approx_lifetime_quantiles(spark, data).collect()
    assert {(row.year, row.is_registered): row.edits for row in actual} == {
        key: len(group) for key, group in lifetimes.items()
    }
    for row in actual:
        group = np.array(lifetimes[row.year, row.is_registered])
        for q, estimate in zip([0.1, 0.5, 0.9, 0.99], row[3:], strict=True):
            assert (
                estimate in group
                and (group < estimate).mean() <= q + 0.005
                and (group <= estimate).mean() >= q - 0.005
            )


def test_heavy_editors(spark, data):
    counts = Counter(
        row["contributor"]
        for row in fetch_statement_rows(data, "export_working_revisions")
        if row["contributor"] is not None
    )
    actual = dict(queries.approx_heavy_editors(spark, data).collect())
    assert {
        name for name, n in counts.items() if n >= 0.005 * counts.total()
    } <= actual.keys()
    for name, estimate in actual.items():
        assert (
            counts[name] >= 0.004 * counts.total()
            and abs(estimate - counts[name]) <= 0.001 * counts.total()
        )


def test_sketches_stay_accurate_at_high_cardinality(crowd):
    for estimate, exact in zip(
        estimates.estimate_store_size(crowd).first(),
        [300_000, 300_000, 300_000, 198_002],
        strict=True,
    ):
        assert_close(estimate, exact)
    heavy_hitters = dict(estimates.find_heavy_hitters(crowd).collect())
    assert heavy_hitters == pytest.approx({"bot": 100_000, "helper": 2000}, abs=300)

    monthly_active = estimates.estimate_active_contributors(
        estimates.build_monthly_sketches(crowd)
    ).collect()
    assert_close(max(row.contributors_12m for row in monthly_active), 198_002)
    duplicated = crowd.union(crowd).repartition(3)
    assert_same_rows(
        estimates.estimate_active_contributors(
            estimates.build_monthly_sketches(duplicated)
        ),
        monthly_active,
    )


def test_rug_plot_sample_is_representative_and_deterministic(spark, small_data):
    scores = contributor_scores(read_histories(spark, small_data))
    population = scores.collect()
    sample = distributions.sample_for_rug_plot(scores).collect()
    assert len(set(sample)) == len(sample) and set(sample) <= set(population)
    assert_same_rows(distributions.sample_for_rug_plot(scores.repartition(5)), sample)
    for is_registered in (False, True):
        stratum, stratum_sample = (
            [row for row in rows if row.is_registered == is_registered]
            for rows in (population, sample)
        )
        assert len(stratum_sample) == min(200, len(stratum))
        for metric in ["score_sum", "score_avg", "score_count"]:
            values, sample_values = (
                np.array([row[metric] for row in rows if row[metric] is not None])
                for rows in (stratum, stratum_sample)
            )
            assert (
                max(
                    abs((values <= value).mean() - (sample_values <= value).mean())
                    for value in values
                )
                <= 0.15
            )
