"""Command-line interface: ``python -m editlife COMMAND`` or ``spark-submit editlife/__main__.py COMMAND``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from editlife import catalog, schemas
from editlife.defaults import FEED_END_TIME
from editlife.plans.dashboard import colonies, refresh
from editlife.plans.dashboard.metrics import DEFAULT_METRICS
from editlife.plans.history.edits import EditHistory, write_clean_edits
from editlife.plans.ingest import conversion, inspection, ranked_run, shards, splitting
from editlife.plans.models import bad_actors, outlook, segments
from editlife.plans.moderation import rollback
from editlife.plans.scoring import incremental, publishing
from editlife.plans.scoring.scores import METRICS, ScoringRules
from editlife.plans.store import compaction, updates
from editlife.reporting import RunReport
from editlife.session import get_session
from editlife.sources.commits import VersionedTable
from editlife.sources.database import DEFAULT_CONNECTIONS, Database, open_database
from editlife.sources.dumps import read_dump_groups, read_dump_lines
from editlife.sources.page_store import PageStore, read_pages
from editlife.sources.page_xml import read_page_files
from editlife.streaming.alerts import Watchlist
from editlife.streaming.contributors import LiveScores
from editlife.streaming.jobs import read_arriving_files, read_feed
from editlife.streaming.landing import PageFileConversion

Handler = Callable[[SparkSession, Namespace], object]
Argument = tuple[str, dict]

_COMMANDS: dict[str, tuple[Handler, Sequence[Argument]]] = {}

_DUMPS = "dumps", {
    "nargs": "+",
    "help": "XML dump files, plain or compressed; folders and globs work too",
}
_STORES = "stores", {"nargs": "+", "help": "page store folders, read as one"}
_STORE = "store", {"help": "a page store folder"}
_OUTPUT = "--output", {"required": True, "help": "the folder to write"}
_TARGET = "--output", {"help": "the store to write; by default the store itself"}
_RESULT = "--output", {
    "help": "a new Parquet folder for the result; without it the first rows are shown"
}
_DATABASE = "--database", {
    "required": True,
    "help": "a jdbc: URL, or a folder for Parquet tables",
}
_JDBC_OPTIONS = [
    (
        "--jdbc-class",
        {
            "help": "the class that implements the jdbc: URL, such as org.postgresql.Driver"
        },
    ),
    (
        "--connections",
        {
            "type": int,
            "default": DEFAULT_CONNECTIONS,
            "help": "the most database connections at a time",
        },
    ),
]
_DUMP_TIME = "--dump-time", {
    "required": True,
    "type": int,
    "help": "when the dump was made, in epoch seconds",
}
_END_TIME = "--end-time", {
    "type": int,
    "default": FEED_END_TIME,
    "help": "up to when lives count, in epoch seconds",
}
_FILES = "files", {"help": "a folder of single-page XML files, or the output of split"}
_FEED = "feed", {"help": "Parquet files of delivered revisions"}
_VERDICTS = "--verdicts", {"help": "the Parquet table of moderators' verdicts"}
_MODEL = "--model", {"required": True, "help": "the folder of the model's versions"}


def _command(name: str, *arguments: Argument) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, [
            *arguments,
            *(_JDBC_OPTIONS if _DATABASE in arguments else []),
        ]
        return handler

    return register


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show()


def _open_database(
    spark: SparkSession, options: Namespace, location: str | None = None
) -> Database:
    return open_database(
        spark, location or options.database, options.jdbc_class, options.connections
    )


def _load_edit_history(spark: SparkSession, options: Namespace) -> EditHistory:
    return EditHistory(read_pages(spark, *options.stores, text=True), options.dump_time)


def _verdicts(spark: SparkSession, options: Namespace) -> DataFrame:
    if not options.verdicts:
        raise SystemExit(
            f"{getattr(options, 'name', options.command)} needs --verdicts"
        )
    return spark.read.schema(schemas.VERDICT).parquet(options.verdicts)


@_command("audit-dumps", _DUMPS, _RESULT)
def _audit_dumps(spark: SparkSession, options: Namespace) -> None:
    """Check dumps for truncation, corruption and oversized pages."""
    _write_or_show(
        splitting.audit_dumps(read_dump_lines(spark, *options.dumps)), options.output
    )


@_command("audit-ranges", _DUMPS, _RESULT)
def _audit_ranges(spark: SparkSession, options: Namespace) -> None:
    """Check dumps for overlaps and for pages outside the id range in the file name."""
    _write_or_show(
        splitting.audit_id_ranges(*read_dump_groups(spark, *options.dumps)),
        options.output,
    )


@_command("split", _DUMPS, _OUTPUT)
def _split(spark: SparkSession, options: Namespace) -> None:
    """Split dumps into one numbered XML document per page."""
    splitting.split_dumps(spark, options.dumps, options.output)


@_command(
    "convert",
    _FILES,
    _OUTPUT,
    (
        "--shards",
        {
            "action": "store_true",
            "help": "work in ten shards, and resume if the output is half done",
        },
    ),
    ("--max-files", {"type": int, "help": "write at most this many Parquet files"}),
)
def _convert(spark: SparkSession, options: Namespace) -> None:
    """Convert page files into a page store."""
    if options.shards:
        shards.convert_shards(spark, options.files, options.output)
    else:
        conversion.convert_page_files(
            spark, options.files, options.output, options.max_files
        )


@_command("quarantine", _FILES, _OUTPUT)
def _quarantine(spark: SparkSession, options: Namespace) -> None:
    """Quarantine page files that would lose data in conversion, recording the reason for each."""
    files_df = read_page_files(spark, options.files)
    table = VersionedTable(spark, options.output)
    inspection.quarantine_files(files_df, table, RunReport("quarantine"))


@_command("salvage", _FILES, _RESULT)
def _salvage(spark: SparkSession, options: Namespace) -> None:
    """Recover intact revisions from page files rejected during conversion."""
    invalid_files_df = inspection.find_invalid_files(
        read_page_files(spark, options.files)
    )
    _write_or_show(inspection.salvage_revisions(invalid_files_df), options.output)


@_command("census", _FILES, _RESULT)
def _profile_xml_elements(spark: SparkSession, options: Namespace) -> None:
    """List the XML elements in page files, and whether the store keeps them."""
    _write_or_show(
        inspection.profile_xml_elements(read_page_files(spark, options.files)),
        options.output,
    )


@_command("ingest", _DUMPS, _OUTPUT)
def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest dumps directly into a page store."""
    conversion.ingest_dumps(spark, options.dumps, options.output)


@_command(
    "score",
    _STORES,
    _DUMP_TIME,
    _DATABASE,
    ("--table", {"default": publishing.SCORE_TABLE}),
    (
        "--successor",
        {
            "choices": ["time", "parent"],
            "default": "time",
            "help": "what ends a revision's life",
        },
    ),
    (
        "--after-dump",
        {
            "choices": ["keep", "clip", "drop"],
            "default": "keep",
            "help": "revisions after the dump time",
        },
    ),
    (
        "--drop-repeats",
        {
            "action": "store_true",
            "help": "count a revision that is stored twice only once",
        },
    ),
    (
        "--drop-hidden-authors",
        {
            "action": "store_true",
            "help": "give no score to revisions without an author",
        },
    ),
    (
        "--split-by-registration",
        {"action": "store_true", "help": "score a name apart from an equal address"},
    ),
)
def _score(spark: SparkSession, options: Namespace) -> None:
    """Compute contributor scores from page stores and publish the score table."""
    rules = ScoringRules(
        **{field.name: getattr(options, field.name) for field in fields(ScoringRules)}
    )
    publishing.publish_scores(
        spark, options.stores, _open_database(spark, options), options.table, rules
    )


@_command(
    "flag",
    _STORES,
    _DUMP_TIME,
    _DATABASE,
    ("--table", {"default": publishing.SCORE_TABLE}),
)
def _flag(spark: SparkSession, options: Namespace) -> None:
    """Flag likely bad actors from the published scores, with their shortest-lived edits as evidence."""
    database = _open_database(spark, options)
    publishing.publish_flags(
        publishing.read_scores(database, options.table),
        database,
        _load_edit_history(spark, options),
    )


@_command("rollback", _STORES, _FEED, _VERDICTS, _DUMP_TIME, _END_TIME, _DATABASE)
def _rollback(spark: SparkSession, options: Namespace) -> None:
    """Publish the revision to restore for each article last edited by a confirmed bad actor."""
    feed_df = spark.read.schema(schemas.FEED_REVISION).parquet(options.feed)
    verdicts_df = _verdicts(spark, options)
    history = _load_edit_history(spark, options)
    database = _open_database(spark, options)
    rollback.publish_rollback_plan(
        history, feed_df, verdicts_df, database, options.end_time
    )


@_command("update-scores", _STORES, _FEED, _DUMP_TIME, _END_TIME, _OUTPUT, _DATABASE)
def _update_scores(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update the running scores from the feed in monthly batches, then publish them."""
    running_scores = incremental.RunningScores(spark, options.output, options.end_time)
    feed_df = spark.read.schema(schemas.FEED_REVISION).parquet(options.feed)
    incremental.apply_feed_by_month(
        running_scores, _load_edit_history(spark, options), feed_df
    )
    _open_database(spark, options).overwrite(
        publishing.RUNNING_TABLE, running_scores.scores()
    )


@_command(
    "export", _STORES, _DATABASE, ("--table", {"default": publishing.REVISION_TABLE})
)
def _export(spark: SparkSession, options: Namespace) -> None:
    """Write one row per article revision to a working table."""
    publishing.export_revisions(
        spark, options.stores, _open_database(spark, options), options.table
    )


@_command(
    "rank",
    _DUMPS,
    _DUMP_TIME,
    _OUTPUT,
    _DATABASE,
    ("--table", {"default": ranked_run.RANKED_TABLE}),
)
def _rank(spark: SparkSession, options: Namespace) -> None:
    """Run the end-to-end pipeline from dumps to the published ranking; rerun to resume."""
    database = _open_database(spark, options)
    ranked_run.rank_from_dumps(
        spark, options.dumps, options.dump_time, options.output, database, options.table
    )


@_command(
    "dashboard",
    _DATABASE,
    (
        "--target",
        {"help": "where to write the dashboard's tables; by default the same database"},
    ),
    (
        "--table",
        {"default": publishing.SCORE_TABLE, "help": "the published score table"},
    ),
    ("--metrics", {"nargs": "+", "choices": list(METRICS), "default": DEFAULT_METRICS}),
)
def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the listing, histograms, summary, leaderboard and rug plot sample from the published scores."""
    source = _open_database(spark, options)
    target = _open_database(spark, options, options.target)
    refresh.refresh_dashboard(source, target, options.metrics, options.table)


@_command(
    "colonies",
    ("files", {"nargs": "+", "help": "CSV files"}),
    ("--year", {"type": int, "help": "keep only this year's figures for one cause"}),
    ("--cause", {"default": colonies.MITES}),
    _RESULT,
)
def _colonies(spark: SparkSession, options: Namespace) -> None:
    """Compute averages for the dashboard's sample bee colony dataset."""
    means_df = colonies.compute_colony_means(
        colonies.read_csv_lines(spark, *options.files), RunReport("colonies")
    )
    _write_or_show(
        (
            colonies.filter_by_year_and_cause(means_df, options.year, options.cause)
            if options.year
            else means_df
        ),
        options.output,
    )


@_command("page", _STORE, ("page_id", {"type": int}), _RESULT)
def _page(spark: SparkSession, options: Namespace) -> None:
    """Look up the stored revisions of one page."""
    _write_or_show(
        conversion.flatten_stored_revisions(
            PageStore(spark, options.store).page(options.page_id)
        ),
        options.output,
    )


@_command("compact", _STORE, _TARGET, ("--file-size", {"default": "256m"}))
def _compact(spark: SparkSession, options: Namespace) -> None:
    """Merge split and duplicate pages, deduplicating revisions and sorting them by timestamp."""
    source = PageStore(spark, options.store)
    target = PageStore(spark, options.output or options.store)
    compaction.compact_store(source, target, options.file_size)


@_command("diff", _STORE, _FILES, _RESULT)
def _diff(spark: SparkSession, options: Namespace) -> None:
    """Show which revisions a newer dump adds, deletes or anonymises."""
    changes_df = updates.diff_redump(
        read_pages(spark, options.store), read_page_files(spark, options.files)
    )
    _write_or_show(changes_df, options.output)


@_command("upsert", _STORE, _FILES, _TARGET)
def _upsert(spark: SparkSession, options: Namespace) -> None:
    """Upsert pages from a newer dump, replacing existing pages and inserting new ones."""
    source = PageStore(spark, options.store)
    target = PageStore(spark, options.output or options.store)
    result_df = updates.upsert_pages(
        source, read_page_files(spark, options.files), target
    )
    RunReport("upsert").record(dict(result_df.groupBy("action").count().collect()))


@_command("merge-feed", _STORE, _FEED, _TARGET)
def _merge_feed(spark: SparkSession, options: Namespace) -> None:
    """Insert feed revisions that are not already in the store."""
    source = PageStore(spark, options.store)
    target = PageStore(spark, options.output or options.store)
    result_df = updates.merge_feed(
        source, spark.read.schema(schemas.FEED_REVISION).parquet(options.feed), target
    )
    RunReport("merge feed").record(
        result_df.groupBy().sum("inserted", "already_stored").first().asDict()
    )


@_command("clean", _STORES, _DUMP_TIME, _OUTPUT)
def _clean(spark: SparkSession, options: Namespace) -> None:
    """Write deduplicated article edits with their lifetime and text, and report what was dropped."""
    write_clean_edits(
        _load_edit_history(spark, options),
        VersionedTable(spark, options.output),
        RunReport("clean edits"),
    )


@_command(
    "analyse",
    ("name", {"choices": list(catalog.ANALYSES), "metavar": "NAME"}),
    _STORES,
    _DUMP_TIME,
    _RESULT,
)
def _analyse(spark: SparkSession, options: Namespace) -> None:
    """Run one analysis on the cleaned edit history of page stores."""
    _write_or_show(
        catalog.ANALYSES[options.name](_load_edit_history(spark, options)),
        options.output,
    )


@_command(
    "train",
    ("name", {"choices": list(catalog.PREDICTIONS)}),
    _STORES,
    _DUMP_TIME,
    _MODEL,
    (
        "--hold-out-from",
        {
            "required": True,
            "type": int,
            "help": "what came from this epoch second on tests the model",
        },
    ),
    _VERDICTS,
)
def _train(spark: SparkSession, options: Namespace) -> None:
    """Train a model, save it as a new version and report metrics on the holdout set."""
    history = _load_edit_history(spark, options)
    report = RunReport(options.name)
    if options.name == "bad-actors":
        bad_actors.predict_bad_actor_risks(
            history,
            _verdicts(spark, options),
            options.model,
            report,
            options.hold_out_from,
        )
    else:
        train_fn = (
            outlook.short_life_risks
            if options.name == "short-lives"
            else outlook.predicted_lives
        )
        train_fn(history, options.model, report, options.hold_out_from)


@_command(
    "predict",
    ("name", {"choices": list(catalog.PREDICTIONS)}),
    _STORES,
    _DUMP_TIME,
    _MODEL,
    _RESULT,
)
def _predict(spark: SparkSession, options: Namespace) -> None:
    """Run inference with the latest saved version of a model."""
    _write_or_show(
        catalog.PREDICTIONS[options.name](
            _load_edit_history(spark, options), options.model
        ),
        options.output,
    )


@_command(
    "segment",
    _STORES,
    _DUMP_TIME,
    _MODEL,
    ("--segments", {"type": int, "default": 5}),
    _RESULT,
)
def _segment(spark: SparkSession, options: Namespace) -> None:
    """Cluster active contributors into behavioural segments and save the centroids."""
    centroids_table = VersionedTable(spark, options.model)
    report = RunReport("segments")
    _write_or_show(
        segments.contributor_segments(
            _load_edit_history(spark, options),
            centroids_table,
            report,
            options.segments,
        ),
        options.output,
    )


@_command(
    "follow",
    ("name", {"choices": list(catalog.STREAM_JOBS)}),
    ("source", {"help": "the folder in which feed files, or page files, arrive"}),
    (
        "--output",
        {"required": True, "help": "the folder for the job's tables and progress"},
    ),
    (
        "--every",
        {
            "help": "keep running at this interval, such as '1 minute'; otherwise catch up and stop"
        },
    ),
    _VERDICTS,
    _END_TIME,
)
def _follow(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    job_class = catalog.STREAM_JOBS[options.name]
    job_args = []
    if job_class is Watchlist:
        job_args.append(_verdicts(spark, options))
    elif job_class is LiveScores:
        job_args.append(options.end_time)
    read_stream = read_arriving_files if job_class is PageFileConversion else read_feed
    job_class(spark, options.output, *job_args).start(
        read_stream(spark, options.source), options.every
    ).awaitTermination()


@_command(
    "query",
    ("name", {"choices": list(catalog.QUERIES), "metavar": "NAME"}),
    ("data", {"help": "a folder of input tables called NAME.parquet"}),
    _RESULT,
)
def _query(spark: SparkSession, options: Namespace) -> None:
    """Run any query on a data folder, with its default parameters."""
    _write_or_show(catalog.QUERIES[options.name](spark, options.data), options.output)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "editlife", description="How long do contributions to a wiki survive?"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name the queries and analyses.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, kwargs in arguments:
            subparser.add_argument(flag, **kwargs)
    return parser


def run(spark: SparkSession, argv: Sequence[str]) -> None:
    """Run one command in an existing SparkSession."""
    options = build_parser().parse_args(argv)
    _COMMANDS[options.command][0](spark, options)


def main() -> None:
    options = build_parser().parse_args()
    if options.command == "list":
        for name, query in catalog.QUERIES.items():
            marker = "*" if name in catalog.ANALYSES else " "
            print(f"{name:28}{marker} {inspect.getdoc(query).splitlines()[0]}")
        print("\n* also runs on any page stores and dump time, through analyse")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("editlife").setLevel(logging.INFO)
    spark = get_session(f"editlife {options.command}")
    try:
        _COMMANDS[options.command][0](spark, options)
    finally:
        spark.stop()
