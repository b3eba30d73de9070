"""Readers for the input tables in a data folder. Each is a Parquet file or folder named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from editlife import schemas

SCHEMAS = {
    "dump_lines": schemas.DUMP_LINE,
    "page_files": schemas.PAGE_FILE,
    "page_histories": schemas.PAGE,
    "revision_feed": schemas.FEED_REVISION,
    "moderator_verdicts": schemas.VERDICT,
    "colony_lines": schemas.CSV_LINE,
    "site_namespaces": schemas.NAMESPACE,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_histories(spark: SparkSession, data_dir: str, text: bool = False) -> DataFrame:
    """Read the ``page_histories`` table, excluding revision text by default."""
    schema = schemas.PAGE if text else schemas.PAGE_WITHOUT_TEXT
    return spark.read.schema(schema).parquet(table_path(data_dir, "page_histories"))
