"""The dashboard's sample dataset: a CSV of the percentage of bee colonies affected, by state, cause and year."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editlife.functions.aggregates import evaluate_once
from editlife.operators.partitioning import spread
from editlife.reporting import RunReport
from editlife.sources.folders import materialize_with_aggregates

MITES = "Varroa_mites"

_KEYS = ["state", "ansi", "affected_by", "year", "state_code"]
_RECORD_SCHEMA = ", ".join(f"{name} string" for name in [*_KEYS, "pct"])

# Spark's CSV reader silently repairs malformed quotes, so each line's format is validated with a regex.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_SIX_FIELDS_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{5}}\z"
_YEAR_PATTERN = r"\A[0-9]{4}\z"
_PERCENTAGE_PATTERN = r"\A(?:NaN|[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\z"

# Spark's minimum file split size.
_SOURCE_BYTES_PER_CORE = 4 * 1024**2


def read_csv_lines(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.text(list(paths)).toDF("line")


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into six typed fields and an ``is_rejected`` flag. Empty fields become null."""
    record = F.from_csv("line", _RECORD_SCHEMA, {"escape": '"'})
    parsed = lines.select("line", evaluate_once(record).alias("record"))

    def get_field(name: str) -> Column:
        return F.nullif(F.col("record")[name], F.lit(""))

    def is_empty_or_matches(name: str, pattern: str) -> Column:
        return F.coalesce(get_field(name).rlike(pattern), F.lit(True))

    is_valid = (
        F.col("line").rlike(_SIX_FIELDS_PATTERN)
        & is_empty_or_matches("year", _YEAR_PATTERN)
        & is_empty_or_matches("pct", _PERCENTAGE_PATTERN)
    )
    fields = {name: get_field(name) for name in _KEYS}
    fields["year"] = get_field("year").try_cast("int")
    fields["pct"] = F.nullif(get_field("pct"), F.lit("NaN")).try_cast("double")
    return parsed.select(
        *(F.when(is_valid, value).alias(name) for name, value in fields.items()),
        (~is_valid).alias("is_rejected"),
    )


def compute_colony_means(lines: DataFrame, report: RunReport) -> DataFrame:
    """Compute the mean percentage per state, cause and year. Report the rejected line count, including headers."""
    aggregated, (rejected_count,) = materialize_with_aggregates(
        parse_records(spread(lines, _SOURCE_BYTES_PER_CORE))
        .groupBy(*_KEYS, "is_rejected")
        .agg(F.avg("pct").alias("mean_pct"), F.count("*").alias("lines")),
        F.sum(F.when(F.col("is_rejected"), F.col("lines"))),
    )
    report.record({"rejected lines": rejected_count or 0})
    return aggregated.dropna(subset=_KEYS).select(*_KEYS, "mean_pct")


def filter_by_year_and_cause(
    means: DataFrame, year: int, cause: str = MITES
) -> DataFrame:
    """Return the mean percentage per state for the given year and cause."""
    filtered = means.filter((F.col("year") == year) & (F.col("affected_by") == cause))
    return filtered.select("state", "ansi", "state_code", "mean_pct")
