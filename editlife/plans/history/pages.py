"""Article-level analyses: stability, top contributors by display time, and historical snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.functions.aggregates import count_where, explode_range, safe_divide
from editlife.functions.epochs import utc_year, year_of, year_start
from editlife.operators.lookups import KeySet
from editlife.operators.ranking import exact_quantile, top_n_per_group
from editlife.operators.running import group_sum, running_min, running_row_number
from editlife.plans.history.edits import EditHistory, PageTimelines
from editlife.plans.scoring.revisions import REVISION_KEY
from editlife.sources.commits import VersionedTable
from editlife.sources.folders import materialize


def page_stability(history: EditHistory) -> DataFrame:
    """Measure how often and how quickly each article is overwritten. Unstable articles may need protection."""
    return history.per_page(_compute_stability)


def _compute_stability(pages: PageTimelines) -> DataFrame:
    is_live = F.col("is_live")
    ranked_edits = pages.by_page.scan(
        pages.placed().select(
            "page_id", "contributor", "is_registered", "life", "is_live", "is_short"
        ),
        ["is_live", "life"],
        place=running_row_number(),
        group_rows=group_sum((~is_live).cast("long")),
    )
    return ranked_edits.groupBy("page_id").agg(
        F.count("*").alias("edits"),
        count_where(~F.col("is_registered")).alias("anonymous_edits"),
        count_where(F.col("is_short")).alias("short_edits"),
        F.count_distinct("contributor").alias("contributors"),
        exact_quantile("life", 0.5).alias("median_life"),
        F.max(F.when(is_live, F.col("life"))).alias("current_age"),
    )


def main_holders(history: EditHistory, count: int = 3) -> DataFrame:
    """Return each article's top ``count`` contributors by display time, with their share of the article's lifetime."""

    def get_top_contributors(pages: PageTimelines) -> DataFrame:
        # A page's edit lifetimes sum to the time between its first edit and the dump.
        display_times = (
            pages.placed(created=running_min("start_epoch"))
            .filter(F.col("contributor").isNotNull())
            .groupBy("page_id", "contributor", "created")
            .agg(F.sum("life").alias("held_seconds"))
        )
        return top_n_per_group(
            display_times, ["page_id"], [F.desc("held_seconds"), "contributor"], count
        )

    share = safe_divide("held_seconds", history.dump_time - F.col("created"))
    return history.per_page(get_top_contributors).select(
        "page_id", "place", "contributor", "held_seconds", share.alias("share")
    )


def new_year_snapshots(history: EditHistory) -> DataFrame:
    """Return each article's revision and text as of 1 January, 00:00 UTC, for every year up to the dump."""
    first_year = utc_year(F.col("start_epoch") - 1) + 1
    last_year = F.coalesce(
        utc_year(F.col("end_epoch") - 1), F.lit(year_of(history.dump_time))
    )
    snapshot_edits = history.edits.select(
        "page_id",
        "revision_id",
        "contributor",
        "start_epoch",
        first_year.alias("first_year"),
        last_year.alias("last_year"),
    ).filter(F.col("first_year") <= F.col("last_year"))
    snapshot_edits = materialize(snapshot_edits)
    # Shuffle only the snapshot texts, on a join key that large pages cannot skew. The merge hint prevents a broadcast.
    texts = history.texts_of(KeySet(snapshot_edits.select(*REVISION_KEY))).hint("merge")
    snapshots = snapshot_edits.join(texts, REVISION_KEY).withColumn(
        "year", explode_range(F.col("first_year"), F.col("last_year"))
    )
    age = year_start(F.col("year")) - F.col("start_epoch")
    return snapshots.select(
        "year",
        "page_id",
        "revision_id",
        "contributor",
        age.alias("age_seconds"),
        "text",
    )


def write_snapshots(history: EditHistory, table: VersionedTable) -> DataFrame:
    """Overwrite ``table`` with the snapshots, partitioned by year, and return the stored rows."""
    snapshots = new_year_snapshots(history)
    version_path = table.add(snapshots.write.partitionBy("year").parquet)
    return (
        snapshots.sparkSession.read.schema(snapshots.schema)
        .parquet(version_path)
        .select(*snapshots.columns)
    )
