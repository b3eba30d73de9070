"""Update a page store from a newer dump or from the revision feed."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife import schemas
from editlife.functions.aggregates import count_where
from editlife.functions.contributors import has_contributor_name
from editlife.functions.epochs import epoch_seconds
from editlife.operators.groups import Groups
from editlife.operators.lookups import KeySet
from editlife.plans.ingest.conversion import (
    select_accepted,
    parse_files,
    select_rejected,
)
from editlife.plans.scoring.revisions import (
    REVISION_KEY,
    select_revision_keys,
    explode_revisions,
)
from editlife.plans.store.nesting import nest_revisions
from editlife.sources.folders import materialize, unsorted_writes
from editlife.sources.page_store import SOURCE_COLUMN, PageStore


def get_latest_pages(parsed: DataFrame) -> DataFrame:
    """Deduplicate accepted pages by id, keeping the one whose file name sorts last (the latest dump).

    ``parsed`` is scanned more than once. Only pages that appear in multiple files are shuffled.
    """
    pages = select_accepted(parsed).filter(F.col("id").isNotNull())
    duplicate_ids = pages.groupBy("id").count().filter(F.col("count") > 1).select("id")
    duplicate_keys = KeySet(duplicate_ids)
    latest_candidates = (
        duplicate_keys.candidates(pages)
        .groupBy("id")
        .agg(F.max_by(F.struct(*schemas.PAGE.names), SOURCE_COLUMN).alias("page"))
    )
    return (
        duplicate_keys.others(pages)
        .drop(SOURCE_COLUMN)
        .unionByName(
            latest_candidates.join(duplicate_ids, "id", "semi").select("page.*")
        )
    )


def _join_on_page_ids(pages: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return Groups.measure(pages, "id").join(
        pages, ids.select("id"), how, spread_by=F.col("revision.id")
    )


def upsert_pages(source: PageStore, files: DataFrame, target: PageStore) -> DataFrame:
    """Upsert redumped pages into the pages of ``source`` and write them to ``target``, which may be the same store.

    Rejected files are quarantined and leave their stored pages unchanged. Returns a summary for every page.
    Unchanged pages are not shuffled, and an in-place upsert rewrites only the files that contain a redumped page.
    """
    existing = source.pages(text=True)
    parsed = materialize(parse_files(files))
    incoming = get_latest_pages(parsed)
    incoming_keys = KeySet(select_accepted(parsed).select("id").dropna().distinct())
    if target.root == source.root:
        affected_files = source.files_with(incoming_keys.candidates)
        unchanged = incoming_keys.others(source.pages(text=True, files=affected_files))
        target.rewrite(
            affected_files,
            unchanged.unionByName(incoming),
            quarantine=select_rejected(parsed),
        )
    else:
        target.replace(
            incoming_keys.others(existing).unionByName(incoming),
            quarantine=select_rejected(parsed),
        )

    target_stats = target.pages().select(
        "id",
        F.lit(1).alias("row"),
        F.array_size("revision.id").alias("revisions"),
        F.array_max("revision.id").alias("newest"),
        "title",
    )
    combined = _union_tables(
        target_stats,
        existing.select("id", F.lit(1).alias("old")),
        incoming.select("id", F.lit(1).alias("new")),
    )
    action = (
        F.when(F.count("new") == 0, "kept")
        .when(F.count("old") == 0, "inserted")
        .otherwise("replaced")
    )
    return (
        combined.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("page_id"))
        .agg(
            action.alias("action"),
            F.count("row").alias("page_rows"),
            F.coalesce(F.sum("revisions"), F.lit(0)).alias("revisions"),
            F.max("newest").alias("max_revision_id"),
            F.min("title").alias("title"),
        )
    )


def diff_redump(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Return the revisions changed by a newer dump, labeled ``added``, ``removed`` or ``author_hidden``.

    Only pages present in both the store and the dump are compared.
    """
    without_text = F.transform("revision", lambda revision: revision.dropFields("text"))
    incoming = get_latest_pages(
        materialize(
            parse_files(files).withColumn("revision", without_text).drop("page_xml")
        )
    )

    def select_author_flags(
        df: DataFrame, other_df: DataFrame, flag_column: str
    ) -> DataFrame:
        return explode_revisions(_join_on_page_ids(df, other_df, "semi")).select(
            "page_id",
            F.col("revision.id").alias("revision_id"),
            has_contributor_name(F.col("revision.contributor")).alias(flag_column),
        )

    combined = _union_tables(
        select_author_flags(pages, incoming, "old_names"),
        select_author_flags(incoming, pages.select("id").distinct(), "new_names"),
    )
    old_has_author = F.bool_or("old_names")
    new_has_author = F.bool_or("new_names")
    change_type = (
        F.when(old_has_author.isNull(), "added")
        .when(new_has_author.isNull(), "removed")
        .when(old_has_author & ~new_has_author, "author_hidden")
    )
    return combined.groupBy(*REVISION_KEY).agg(change_type.alias("change")).dropna()


def merge_feed(source: PageStore, feed: DataFrame, target: PageStore) -> DataFrame:
    """Insert the feed revisions missing from ``source`` and return a summary for every page in the feed.

    A history may span multiple rows, so an in-place merge only appends a part and rewrites nothing. Inserted rows
    keep the namespace and title that their revisions had in the feed.
    """
    existing = source.pages(text=True)
    existing_keys = (
        select_revision_keys(source.pages())
        .distinct()
        .withColumn("is_held", F.lit(True))
    )
    page_groups = Groups.measure(feed, "page_id", "ns", "title")
    deduplicated = (
        feed.drop("published_at")
        .dropDuplicates(REVISION_KEY)
        .join(existing_keys, REVISION_KEY, "left")
        .fillna(False, ["is_held"])
    )
    # Partition pruning in the downstream steps means each staged revision is read back only once.
    with unsorted_writes(feed.sparkSession, folders=4):
        staged = materialize(
            page_groups.marked(deduplicated, "is_hot"), "is_held", "is_hot"
        )
    new_revisions = staged.filter(~F.col("is_held")).withColumnRenamed(
        "edited_at", "saved_at"
    )
    nested = page_groups.split(
        new_revisions,
        lambda df, groups: nest_revisions(
            df.filter(F.col("is_hot") == groups.only_hot), groups
        ),
    )
    inserts = nested.withColumnRenamed("page_id", "id").select(*schemas.PAGE.names)
    if target.root != source.root:
        target.replace(existing.unionByName(inserts))
    elif not new_revisions.isEmpty():
        target.add(f"feed-{len(target.parts()) + 1}", inserts)

    target_revisions = (
        explode_revisions(target.pages())
        .groupBy("page_id", F.col("revision.id").alias("revision_id"))
        .agg(
            F.max("revision.timestamp").alias("saved_at"),
            F.count("*").alias("copies_after"),
        )
    )
    copies_before = F.coalesce(F.array_size("revision.id"), F.lit(0)).alias(
        "copies_before"
    )
    combined = _union_tables(
        staged.filter("is_held").select("page_id", "is_held"),
        existing.select(F.col("id").alias("page_id"), copies_before),
        target_revisions,
    )
    page_summary = combined.groupBy("page_id").agg(
        (F.count("copies_before") == 0).alias("is_new_page"),
        (
            F.zeroifnull(F.sum("copies_after")) - F.zeroifnull(F.sum("copies_before"))
        ).alias("inserted"),
        count_where(F.col("is_held")).alias("already_stored"),
        F.count("revision_id").alias("revisions_after"),
        epoch_seconds(F.max("saved_at")).alias("last_epoch"),
    )
    return page_summary.filter(F.col("inserted") + F.col("already_stored") > 0)


def _union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name. Aggregating the union once replaces a join per table and avoids join skew."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
