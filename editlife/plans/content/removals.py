"""Detection of edits that remove most or all of an article's text, and their time to repair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlife.functions.aggregates import explode_range
from editlife.functions.epochs import floor_div
from editlife.operators.running import previous_non_null, lag_value
from editlife.plans.history.edits import EDIT_ORDER, EditHistory, PageTimelines

# A removal shrinks a text of at least 50 characters to a fifth or less. It is repaired at half the original length.
_MIN_CHARS = 50
_SHRINK_FACTOR = 5


def mass_removals(history: EditHistory) -> DataFrame:
    """Return each mass removal with the first later edit that repairs it. Edits with unknown text are skipped.

    This avoids comparing each removal with all later edits. A page stays below a removal's repair threshold until
    it is repaired, so any further removal has at most half that threshold. Among removals whose thresholds have the
    same bit length, only the latest can therefore be unrepaired, and an edit that lengthens the text only has to
    check one removal per bit length that it spans.
    """
    return history.with_features(
        new_chars=lambda text: F.length(text).cast("long")
    ).per_page(_find_removals)


def _find_removals(pages: PageTimelines) -> DataFrame:
    edits = pages.along(
        pages.copies.dropna(subset="new_chars"), old_chars=lag_value("new_chars")
    )
    old_chars = F.col("old_chars")
    new_chars = F.col("new_chars")
    is_removal = (old_chars >= _MIN_CHARS) & (new_chars * _SHRINK_FACTOR <= old_chars)
    repair_chars = floor_div(old_chars + 1, 2)
    min_bits = _bit_length(F.when(is_removal, repair_chars).otherwise(old_chars + 1))
    max_bits = _bit_length(F.when(is_removal, repair_chars).otherwise(new_chars))
    events = edits.filter(is_removal | (new_chars > old_chars)).withColumn(
        "digits", explode_range(min_bits, max_bits)
    )
    removal = F.when(
        is_removal,
        F.struct("digits", "revision_id", repair_chars.alias("repair_chars")),
    )
    with_latest_removal = pages.by_page.scan(
        events, ["digits", *EDIT_ORDER], latest=previous_non_null(removal)
    )
    is_repair = (F.col("latest.digits") == F.col("digits")) & (
        new_chars >= F.col("latest.repair_chars")
    )

    removal_id = F.when(is_removal, F.col("revision_id")).otherwise(
        F.col("latest.revision_id")
    )
    removal_details = F.struct("contributor", "old_chars", "new_chars", "start_epoch")
    removals_with_repairs = (
        with_latest_removal.filter(is_removal | is_repair)
        .groupBy("page_id", removal_id.alias("removal_id"))
        .agg(
            F.max(F.when(is_removal, removal_details)).alias("removal"),
            F.min(F.when(~is_removal, F.struct(*EDIT_ORDER))).alias("repair"),
        )
    )
    repaired_at = F.coalesce("repair.start_epoch", F.lit(pages.dump_time))
    return removals_with_repairs.select(
        "page_id",
        F.col("removal_id").alias("revision_id"),
        "removal.contributor",
        "removal.old_chars",
        "removal.new_chars",
        F.col("repair.revision_id").alias("repair_revision_id"),
        (repaired_at - F.col("removal.start_epoch")).alias("damage_seconds"),
    )


def _bit_length(value: Column) -> Column:
    return F.length(F.bin(value))
