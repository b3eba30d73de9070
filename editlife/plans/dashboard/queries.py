"""Dashboard queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from editlife.plans.dashboard import colonies, distributions, listings, refresh
from editlife.plans.scoring.publishing import SCORE_TABLE
from editlife.plans.scoring.scores import METRICS, contributor_scores
from editlife.reporting import RunReport
from editlife.sources.database import Database, output_database
from editlife.sources.tables import read_histories, read_table


def _compute_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return contributor_scores(read_histories(spark, data_dir))


def _publish_to_database(spark: SparkSession, data_dir: str) -> Database:
    database = output_database(spark)
    database.overwrite(SCORE_TABLE, _compute_scores(spark, data_dir))
    return database


def dashboard_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published scores, numbered in listing order for pagination."""
    database = _publish_to_database(spark, data_dir)
    refresh.write_listing(database, database)
    return listings.from_display_columns(
        database.read(refresh.LISTING_TABLE, split_on="row_no")
    )


def dashboard_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of all three published score metrics by registration status."""
    database = _publish_to_database(spark, data_dir)
    refresh.write_histograms(database, database, tuple(METRICS))
    return database.read(refresh.HISTOGRAM_TABLE)


def leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 contributors for each metric."""
    return listings.build_leaderboards(_compute_scores(spark, data_dir))


def contributor_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every contributor by total edit lifetime, mean edit lifetime and edit count."""
    return listings.rank_contributors(_compute_scores(spark, data_dir))


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range, mean and quantiles of each metric for registered and anonymous contributors."""
    return distributions.summarize_metrics(_compute_scores(spark, data_dir))


def rug_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 200 registered and 200 anonymous contributors."""
    return distributions.sample_for_rug_plot(_compute_scores(spark, data_dir))


def colony_survey_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean share of affected bee colonies per state, cause and year."""
    return colonies.compute_colony_means(
        read_table(spark, data_dir, "colony_lines"), RunReport("colonies")
    )


def colony_mite_slice(
    spark: SparkSession, data_dir: str, year: int = 2018
) -> DataFrame:
    """Return the mean share of mite-affected colonies per state for the given year."""
    return colonies.filter_by_year_and_cause(colony_survey_means(spark, data_dir), year)
