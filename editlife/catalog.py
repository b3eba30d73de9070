"""Registry of the queries, analyses, predictions and streaming jobs that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from editlife.plans.content import authorship, removals, reverts, wording
from editlife.plans.content import queries as content
from editlife.plans.dashboard import queries as dashboard
from editlife.plans.history import activity, contributors, pages, reliability
from editlife.plans.history import queries as history
from editlife.plans.history.edits import EditHistory
from editlife.plans.ingest import queries as ingest
from editlife.plans.models import effects, serving, typical
from editlife.plans.models import queries as models
from editlife.plans.moderation import names, patrol, rules
from editlife.plans.moderation import queries as moderation
from editlife.plans.network import lineage, lookalikes, replacements
from editlife.plans.network import queries as network
from editlife.plans.scoring import lifetimes, scores, successors
from editlife.plans.scoring import queries as scoring
from editlife.plans.scoring.revisions import article_revisions
from editlife.plans.store import audit, estimates
from editlife.plans.store import queries as store
from editlife.reporting import RunReport
from editlife.streaming import queries as streaming
from editlife.streaming.activity import BusyPages, HourlyActivity, PageHeads
from editlife.streaming.alerts import QuickReplacements, Reverts, Watchlist
from editlife.streaming.contributors import EditSessions, LiveScores
from editlife.streaming.jobs import StreamJob
from editlife.streaming.landing import FeedLanding, PageFileConversion

# Query functions that take a SparkSession and a data folder.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingest,
        scoring,
        dashboard,
        store,
        history,
        content,
        network,
        models,
        moderation,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# Queries whose only input is an EditHistory.
ANALYSES: dict[str, Callable[[EditHistory], DataFrame]] = {
    "revision_lifetimes": lambda edits: scores.compute_revision_lifetimes(
        edits.pages, scores.ScoringRules(edits.dump_time)
    ),
    "successor_by_parent": lambda edits: lifetimes.join_parents_to_children(
        article_revisions(edits.pages), edits.dump_time
    ),
    "successor_disagreements": lambda edits: successors.find_successor_mismatches(
        edits, RunReport("successors")
    ),
    "run_counts": lambda edits: scores.compute_stage_counts(edits.pages),
    "approx_counts": lambda edits: estimates.estimate_store_size(edits.pages),
    "approx_active_contributors": lambda edits: estimates.estimate_active_contributors(
        estimates.build_monthly_sketches(edits.pages)
    ),
    "approx_heavy_editors": lambda edits: estimates.find_heavy_hitters(edits.pages),
    "audit_histories": lambda edits: audit.audit_histories(
        edits.pages, edits.dump_time
    ),
    "approx_lifetime_quantiles": estimates.lifetime_quantiles,
    "scores_by_parent_link": successors.parent_link_scores,
    "clean_scores": contributors.clean_scores,
    "scores_until_other_editor": contributors.run_scores,
    "page_relative_scores": contributors.page_relative_scores,
    "ip_range_scores": contributors.ip_range_scores,
    "year_end_scores": contributors.year_end_scores,
    "score_reliability": reliability.score_reliability,
    "page_stability": pages.page_stability,
    "page_main_holders": pages.main_holders,
    "articles_as_of": pages.new_year_snapshots,
    "survival_curve": activity.survival_curve,
    "monthly_activity": activity.monthly_activity,
    "newcomer_retention": activity.newcomer_retention,
    "peak_edit_rates": activity.peak_edit_rates,
    "short_lived_streaks": activity.short_lived_streaks,
    "identity_reverts": reverts.identity_reverts,
    "revert_rates": reverts.revert_rates,
    "restored_text_scores": reverts.version_scores,
    "edit_wars": reverts.edit_wars,
    "mass_removals": removals.mass_removals,
    "word_changes": wording.word_changes,
    "word_persistence": wording.word_persistence,
    "link_spread": wording.link_spread,
    "text_authorship": authorship.passage_authors,
    "authorship_scores": lambda edits: authorship.aggregate_author_totals(
        authorship.passage_authors(edits), edits.dump_time
    ),
    "replacement_graph": replacements.replacement_edges,
    "replacement_authority": lambda edits: replacements.compute_authority(
        replacements.replacement_edges(edits)
    ),
    "conflict_groups": lambda edits: replacements.conflict_groups(
        replacements.replacement_edges(edits)
    ),
    "editor_communities": replacements.communities,
    "revision_lineage": lineage.revision_lineage,
    "lookalike_accounts": lookalikes.lookalike_accounts,
    "page_adjusted_effects": effects.page_adjusted_effects,
    "typical_lives": typical.typical_lives,
    "revert_limit_breaches": rules.revert_limit_breaches,
    "revert_delays_by_hour": patrol.revert_delays_by_hour,
    "confusable_names": names.confusable_names,
}

# Inference functions that take an EditHistory and the path of a saved model.
PREDICTIONS: dict[str, Callable[[EditHistory, str], DataFrame]] = {
    "bad-actors": serving.contributor_risks,
    "short-lives": serving.live_edit_risks,
    "lifetimes": serving.live_edit_lives,
}

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "page-files": PageFileConversion,
    "landing": FeedLanding,
    "scores": LiveScores,
    "sessions": EditSessions,
    "page-heads": PageHeads,
    "hourly-activity": HourlyActivity,
    "busy-pages": BusyPages,
    "quick-replacements": QuickReplacements,
    "reverts": Reverts,
    "watchlist": Watchlist,
}
