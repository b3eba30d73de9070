"""The nested page store, where each Parquet row holds a page and some or all of its revisions."""

from collections.abc import Callable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from editlife import schemas
from editlife.sources.commits import CommitLog
from editlife.sources.folders import (
    LARGE_ROW_OPTIONS,
    exists,
    list_folder,
    read_folders,
)

# The source document of a stored page or quarantined record.
SOURCE_COLUMN = "source_file"

PAGES, QUARANTINE = "pages", "quarantine"
QUARANTINE_SCHEMA = (
    StructType()
    .add(SOURCE_COLUMN, "string")
    .add("piece_no", "integer")
    .add("reason", "string")
    .add("page_xml", "string")
)

_WHOLE, _REWRITE = "whole", "rewrite"
_SUPERSEDED, _FILE = "superseded", "file_name"
_TABLE = "table"

# Sorted rows and a Bloom filter let a lookup by page id skip nearly all data, without partitioning by page.
_LOOKUP_OPTIONS = {
    "parquet.bloom.filter.enabled#id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


class PageStore:
    """A page store under ``root``.

    It is written in named parts, each committed atomically with its quarantine tables. A plain Parquet folder of
    pages can also be read as a store.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = CommitLog(spark, root)

    def parts(self) -> dict[str, str]:
        """Return a mapping of committed part names to their folders, oldest first."""
        return {
            label.partition("-")[2]: folder
            for label, folder in self._commits.finished().items()
        }

    def require_empty(self) -> None:
        if self.parts() or self._is_plain():
            raise FileExistsError(
                f"{self.root} already exists; choose a new store folder"
            )

    def prepare(self) -> None:
        """Initialize the root as a writable store, if it is not one already."""
        if self._is_plain():
            raise FileExistsError(
                f"{self.root} is a plain folder and can only be read; write to a new store"
            )
        self._commits.begin()

    def add(self, name: str, pages: DataFrame, **quarantine_tables: DataFrame) -> None:
        """Add a part and its named ``quarantine_tables``, unless a part called ``name`` is already committed."""

        def write_part(folder: str) -> None:
            _lookup_writer(pages).parquet(table_folder(folder, PAGES))
            for table, df in quarantine_tables.items():
                df.write.parquet(table_folder(folder, table))

        self._add_part(name, write_part)

    def add_parsed(self, name: str, parsed_df: DataFrame) -> None:
        """Like ``add``, but in a single pass: rows with a ``reason`` are quarantined and the rest stored as pages."""
        labelled_df = parsed_df.withColumn(
            _TABLE, F.when(F.col("reason").isNull(), PAGES).otherwise(QUARANTINE)
        )
        self._add_part(
            name, _lookup_writer(labelled_df, _TABLE).partitionBy(_TABLE).parquet
        )

    def replace(self, pages: DataFrame, **quarantine_tables: DataFrame) -> None:
        """Add a part that supersedes all earlier pages. They remain on disk, and stay visible until it is committed."""
        self.add(f"{_WHOLE}-{len(self.parts()) + 1}", pages, **quarantine_tables)

    def rewrite(
        self, files: Sequence[str], pages: DataFrame, **quarantine_tables: DataFrame
    ) -> None:
        """Add a part that supersedes only the given ``files``, as returned by ``files_with``."""
        superseded_df = self.spark.createDataFrame(
            pa.table({_FILE: pa.array(files, pa.string())})
        )
        self.add(
            f"{_REWRITE}-{len(self.parts()) + 1}",
            pages,
            **quarantine_tables,
            **{_SUPERSEDED: superseded_df},
        )

    def files_with(self, filter_fn: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Return the names of files containing current pages that pass ``filter_fn``. Pages are read without text."""
        return [
            name
            for (name,) in filter_fn(self._filed(schemas.PAGE_WITHOUT_TEXT))
            .select(_FILE)
            .distinct()
            .collect()
        ]

    def pages(
        self,
        text: bool = False,
        part: str | None = None,
        extra: str | None = None,
        files: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the current pages, or those in ``part`` or ``files``. ``extra`` is DDL for additional stored columns."""
        schema = StructType(list(schemas.PAGE if text else schemas.PAGE_WITHOUT_TEXT))
        for field in StructType.fromDDL(extra) if extra else []:
            schema.add(field)
        pages_df = self._filed(schema, part)
        return (
            pages_df if files is None else pages_df.filter(F.col(_FILE).isin(files))
        ).select(*schema.names)

    def _filed(self, schema: StructType, part: str | None = None) -> DataFrame:
        """Read the pages with a file name column. Filtering on that column avoids opening the other files."""
        if not self._commits.in_use():
            return (
                self.spark.read.schema(schema)
                .parquet(self.root)
                .select("*", f"_metadata.{_FILE}")
            )
        active_parts: dict[str, str] = {}
        for name, folder in self.parts().items():
            if part is None and name.startswith(_WHOLE):
                active_parts.clear()
            if part in (None, name):
                active_parts[name] = folder
        pages_df = self._read(list(active_parts.values()), PAGES, schema)
        if not any(
            exists(self.spark, table_folder(folder, PAGES))
            for folder in active_parts.values()
        ):
            return pages_df.withColumn(_FILE, F.lit(""))
        rewrite_folders = [
            folder for name, folder in active_parts.items() if name.startswith(_REWRITE)
        ]
        superseded = (
            self._read(
                rewrite_folders, _SUPERSEDED, StructType().add(_FILE, "string")
            ).collect()
            if rewrite_folders
            else []
        )
        return pages_df.select("*", f"_metadata.{_FILE}").filter(
            ~F.col(_FILE).isin([name for (name,) in superseded])
        )

    def page(self, page_id: int) -> DataFrame:
        """Return the rows for one page, including text."""
        return self.pages(text=True).filter(F.col("id") == page_id)

    def set_aside(
        self,
        table: str = QUARANTINE,
        schema: StructType = QUARANTINE_SCHEMA,
        part: str | None = None,
    ) -> DataFrame:
        """Read a quarantine table from all parts, or only from ``part``."""
        return self._read(
            [folder for name, folder in self.parts().items() if part in (None, name)],
            table,
            schema,
        )

    def _add_part(self, name: str, write_fn: Callable[[str], object]) -> None:
        self.prepare()
        parts = self.parts()
        if name not in parts:
            self._commits.once(f"{len(parts) + 1:08d}-{name}", write_fn)

    def _read(
        self, part_folders: Sequence[str], table: str, schema: StructType
    ) -> DataFrame:
        folders = (table_folder(part, table) for part in part_folders)
        return read_folders(
            self.spark,
            schema,
            [folder for folder in folders if exists(self.spark, folder)],
        )

    def _is_plain(self) -> bool:
        return bool(list_folder(self.spark, self.root)) and not self._commits.in_use()


def table_folder(part: str, table: str) -> str:
    """Return the path of the pages table or a quarantine table within a part's folder."""
    return f"{part}/{_TABLE}={table}"


def _lookup_writer(pages: DataFrame, *leading_columns: str) -> DataFrameWriter:
    return pages.sortWithinPartitions(*leading_columns, "ns", "id").write.options(
        **_LOOKUP_OPTIONS, **LARGE_ROW_OPTIONS
    )


def read_pages(spark: SparkSession, *roots: str, text: bool = False) -> DataFrame:
    """Union the pages of one or more stores using a single explicit schema. Rows are not deduplicated."""
    if not roots:
        raise ValueError("name at least one page store")
    return reduce(
        DataFrame.unionByName, (PageStore(spark, root).pages(text) for root in roots)
    )
