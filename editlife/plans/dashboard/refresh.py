"""Jobs that build the dashboard tables from the published score table."""

from collections.abc import Sequence

from editlife.plans.dashboard import distributions, listings
from editlife.plans.dashboard.metrics import DEFAULT_METRICS, validate_metrics
from editlife.plans.scoring.publishing import SCORE_TABLE, read_scores
from editlife.reporting import RunReport
from editlife.sources.database import Database
from editlife.sources.folders import materialize

LISTING_TABLE = "dashboard_listing"
HISTOGRAM_TABLE = "dashboard_histograms"


def write_listing(
    source: Database, target: Database, score_table: str = SCORE_TABLE
) -> None:
    target.overwrite(
        LISTING_TABLE,
        listings.to_display_columns(
            listings.build_numbered_listing(read_scores(source, score_table))
        ),
    )


def write_histograms(
    source: Database,
    target: Database,
    metrics: Sequence[str] = DEFAULT_METRICS,
    score_table: str = SCORE_TABLE,
) -> None:
    validate_metrics(metrics)
    target.overwrite(
        HISTOGRAM_TABLE,
        distributions.build_histograms(
            materialize(read_scores(source, score_table)), metrics
        ),
    )


def refresh_dashboard(
    source: Database,
    target: Database,
    metrics: Sequence[str] = DEFAULT_METRICS,
    score_table: str = SCORE_TABLE,
) -> RunReport:
    """Overwrite all dashboard tables, reading the score table only once."""
    validate_metrics(metrics)
    report = RunReport("dashboard")
    with report.stage("read scores"):
        scores = materialize(read_scores(source, score_table))
    table_builders = {
        LISTING_TABLE: lambda: listings.to_display_columns(
            listings.build_numbered_listing(scores)
        ),
        HISTOGRAM_TABLE: lambda: distributions.build_histograms(scores, metrics),
        "dashboard_summary": lambda: distributions.summarize_metrics(scores, metrics),
        "dashboard_leaders": lambda: listings.build_leaderboards(scores, metrics),
        "dashboard_rug": lambda: distributions.sample_for_rug_plot(scores),
    }
    for table_name, build_table in table_builders.items():
        with report.stage(table_name):
            target.overwrite(table_name, build_table())
    return report
