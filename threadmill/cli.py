"""The command line: ``python -m threadmill --help``."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators.cleaning import MissingFieldsError
from threadmill.operators.parsing import MalformedLineError
from threadmill.operators.sampling import HEAD_SIZE
from threadmill.plans import (
    clean,
    counts,
    ingest,
    load,
    lookup,
    routes,
    samples,
    summaries,
    upkeep,
)
from threadmill.plans.archive import build_archive
from threadmill.plans.period import retrieve_period
from threadmill.plans.reports import ReportUsageError, run_report
from threadmill.plans.split import split_mixed_dumps
from threadmill.plans.threads import export_threads
from threadmill.plans.verify import DamagedStoreError, require_integrity, verify_tables
from threadmill.queries.catalog import get_named_queries
from threadmill.schemas import KINDS, RecordKind
from threadmill.scratch import materialize
from threadmill.session import build_session
from threadmill.sources.archive import union_by_kind
from threadmill.sources.dumps import DamagedDumpError
from threadmill.sources.jsonl import read_cleaned
from threadmill.sources.parquet import replace_table
from threadmill.sources.store import Store, WithdrawalError
from threadmill.sources.tsv import write_tsv
from threadmill.streaming.ingest import watch_dumps

CommandHandler = Callable[[SparkSession, Namespace], None]

_ROUTES = {
    "summary": routes.dumps_to_user_summary,
    "tables": routes.dumps_to_stored_tables,
    "folders": routes.publish_theme_folders,
}
# Faults in the input or the arguments, which deserve a message and not a traceback.
_USER_ERRORS = (
    AnalysisException,
    DamagedDumpError,
    DamagedStoreError,
    FileNotFoundError,
    MalformedLineError,
    MissingFieldsError,
    ReportUsageError,
    WithdrawalError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "reports":
        for name, query in get_named_queries().items():
            print(f"{name:32}{query.summary}")
        return 0
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    try:
        args.run(spark, args)
    except _USER_ERRORS as error:
        print(f"threadmill: {error}", file=sys.stderr)
        return 1
    return 0


def _split(spark: SparkSession, args: Namespace) -> None:
    """split dumps that mix all communities into a raw file for each theme"""
    (kind,) = _get_selected_kinds(args)
    lines = split_mixed_dumps(
        spark, args.sources, args.root, kind, args.theme, args.single_file
    )
    lines.orderBy(F.desc("lines")).show(truncate=False)


def _clean(spark: SparkSession, args: Namespace) -> None:
    """cut raw dumps down to the kept fields, as JSON lines"""
    for kind in _get_selected_kinds(args):
        clean.clean_to_jsonl(
            spark, args.root, args.themes, kind, args.strict, args.single_file
        )


def _extract(spark: SparkSession, args: Namespace) -> None:
    """write the kept fields of one file as TSV, failing if a field never occurs"""
    (kind,) = _get_selected_kinds(args)
    clean.extract_to_tsv(
        spark, args.source, args.target, kind, args.strict, args.single_file
    )


def _count(spark: SparkSession, args: Namespace) -> None:
    """write each user's comment and post counts from the cleaned files"""
    for kind in _get_selected_kinds(args):
        counts.counts_to_tsv(spark, args.root, args.themes, kind, args.single_file)


def _rank(spark: SparkSession, args: Namespace) -> None:
    """merge the two count files into the ranked user summary"""
    counts.rank_counts(spark, args.root, args.themes, args.single_file)


def _summarize(spark: SparkSession, args: Namespace) -> None:
    """write the unfiltered user summary under a name that holds the totals"""
    job = summaries.summarize_stored if args.stored else summaries.summarize_cleaned
    job(spark, args.root, args.themes, args.single_file)


def _load(spark: SparkSession, args: Namespace) -> None:
    """add records with new ids to the stored tables"""
    if args.raw:
        load.load_raw(
            spark,
            args.root,
            args.themes,
            _get_selected_kinds(args),
            args.load_id,
            args.strict,
        )
    else:
        load.load_cleaned(
            spark, args.root, args.themes, _get_selected_kinds(args), args.load_id
        )


def _preview(spark: SparkSession, args: Namespace) -> None:
    """show how many cleaned records a load would add, and why it would skip the others"""
    tables = Store(spark, args.root).tables()

    def preview(kind: RecordKind) -> DataFrame:
        records = read_cleaned(
            spark, args.root, args.themes, kind, ["id", "author"], numbered=True
        )
        return load.preview_load(records, tables[kind])

    _output_result(union_by_kind(preview), args)


def _loads(spark: SparkSession, args: Namespace) -> None:
    """list the loads of the stored tables and the rows that each accounts for"""
    _output_result(upkeep.delivery_log(spark, args.root), args)


def _verify(spark: SparkSession, args: Namespace) -> None:
    """check the stored tables for lost files and for repeated, misplaced or erased rows"""
    report = materialize(verify_tables(spark, args.root))
    _output_result(report.orderBy("is_sound", "kind", "batch"), args)
    require_integrity(report)


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """take a load back out of the stored tables, restoring the later copies that it blocked"""
    for folder in upkeep.roll_back_delivery(spark, args.root, args.load):
        print(f"superseded, and safe to delete while no job runs: {folder}")


def _period(spark: SparkSession, args: Namespace) -> None:
    """write what the themes wrote in a period, with every comment and post that it answers"""
    retrieve_period(
        spark, args.root, args.theme, (args.start, args.end), args.to, args.single_file
    )


def _sample(spark: SparkSession, args: Namespace) -> None:
    """write the first records of the cleaned files"""
    for kind in _get_selected_kinds(args):
        samples.sample_cleaned(spark, args.root, args.themes, kind, args.size)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """gather theme folders into the Parquet tables that reports read"""
    build_archive(spark, args.root, args.themes, args.to, args.raw)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """clean a folder of compressed dumps, and go on to a summary, the tables or theme folders"""
    if args.then:
        _ROUTES[args.then](spark, args.dumps, args.root, args.single_file)
    else:
        ingest.ingest_dumps(spark, args.dumps, args.root)
    report = ingest.IngestedDumps(spark, args.root).report()
    sums = (F.sum(name).alias(name) for name in ("records", "rejected_lines"))
    report.groupBy("status").agg(F.count("*").alias("files"), *sums).show()
    report.where(F.col("status") != "ok").select("file_name", "status").show(
        truncate=False
    )


def _sync(spark: SparkSession, args: Namespace) -> None:
    """load the compressed dumps that are new or replaced, and show what changed"""
    log = routes.sync_dumps(spark, args.dumps, args.root)
    _output_result(
        log if args.output else log.where(F.col("action") != "unchanged"), args
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """merge the files that many loads have left in the stored tables"""
    for folder in upkeep.compact_tables(spark, args.root, args.settle):
        print(f"superseded, and safe to delete while no job runs: {folder}")


def _erase(spark: SparkSession, args: Namespace) -> None:
    """erase authors from the stored tables and keep later loads from bringing them back"""
    for folder in upkeep.erase_authors(spark, args.root, args.names):
        print(
            f"may still hold erased rows; delete it to complete the erasure: {folder}"
        )


def _threads(spark: SparkSession, args: Namespace) -> None:
    """write each theme's stored discussions in reading order, as JSON lines"""
    export_threads(spark, args.root, args.single_file)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """load compressed dumps into the stored tables as they arrive"""
    watch_dumps(spark, args.dumps, args.root, args.interval).awaitTermination()


def _sql(spark: SparkSession, args: Namespace) -> None:
    """run SQL over the stored tables comments and posts"""
    _output_result(
        lookup.query_table(spark, args.root, args.text, dict(args.arg), args.theme),
        args,
    )


def _fetch(spark: SparkSession, args: Namespace) -> None:
    """retrieve the themes' stored comments and posts by their ids"""
    references = spark.read.text(args.references).select(
        F.trim("value").alias("reference")
    )
    requests = references.withColumn("theme", F.explode(F.lit(args.themes)))
    _output_result(lookup.records_by_id(requests, args.root), args)


def _report(spark: SparkSession, args: Namespace) -> None:
    """run a named query over the stored tables or an archive of Parquet tables"""
    report = get_named_queries()[args.name].run
    _output_result(
        run_report(spark, report, args.archive, dict(args.arg), args.authors), args
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="threadmill", description="Process discussion-forum archives."
    )
    known = _get_argument_specs()
    for option in ("--master", "--conf"):
        parser.add_argument(option, **known[option])
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(run: CommandHandler, *arguments: str) -> None:
        name = run.__name__.lstrip("_")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        for argument in arguments:
            subparser.add_argument(argument, **known[argument])

    command(_split, "kind", "root", "sources", "--theme", "--single-file")
    command(_clean, "root", "themes", "--kind", "--strict", "--single-file")
    command(_extract, "kind", "source", "target", "--strict", "--single-file")
    command(_count, "root", "themes", "--kind", "--single-file")
    command(_rank, "root", "themes", "--single-file")
    command(_summarize, "root", "themes", "--stored", "--single-file")
    command(_load, "root", "themes", "--kind", "--raw", "--strict", "--load-id")
    command(_preview, "root", "themes", "--output", "--single-file")
    command(_sample, "root", "themes", "--kind", "--size")
    command(_sql, "root", "text", "--arg", "--theme", "--output", "--single-file")
    command(_fetch, "root", "references", "themes", "--output", "--single-file")
    command(_period, "root", "start", "end", "--to", "--theme", "--single-file")
    command(_ingest, "dumps", "root", "--then", "--single-file")
    command(_sync, "dumps", "root", "--output", "--single-file")
    command(_watch, "dumps", "root", "--interval")
    command(_loads, "root", "--output", "--single-file")
    command(_verify, "root", "--output", "--single-file")
    command(_withdraw, "root", "load")
    command(_compact, "root", "--settle")
    command(_erase, "root", "names")
    command(_threads, "root", "--single-file")
    command(_archive, "root", "themes", "--to", "--raw")
    command(
        _report, "name", "archive", "--arg", "--authors", "--output", "--single-file"
    )
    commands.add_parser("reports", help="list the named queries")
    return parser


def _get_argument_specs() -> dict[str, dict[str, Any]]:
    kinds = [kind.name for kind in KINDS]
    switch = {"action": "store_true"}
    assignments = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    return {
        "root": {
            "help": "the folder that holds the theme folders and the stored tables"
        },
        "themes": {"nargs": "+", "help": "names of communities"},
        "kind": {"choices": kinds},
        "source": {"help": "a JSON-lines file"},
        "sources": {
            "nargs": "+",
            "help": "dumps of any communities, plain or .zst, in order",
        },
        "start": {
            "type": _moment,
            "help": "the start of the period, such as 2023-01-01 (UTC)",
        },
        "end": {"type": _moment, "help": "the first day or moment after the period"},
        "load": {"help": "a load's name, as the loads command shows it"},
        "--theme": {
            "action": "append",
            "help": "only this community; may be given many times",
        },
        "--settle": {
            **switch,
            "help": "free the blocked copies; no load can be withdrawn then",
        },
        "target": {"help": "the TSV to write"},
        "dumps": {
            "help": "a folder of <theme>_comments.zst and <theme>_submissions.zst"
        },
        "text": {"help": "the query, with :name for parameters"},
        "name": {
            "choices": get_named_queries(),
            "metavar": "name",
            "help": "see the reports command",
        },
        "archive": {
            "help": "the root of the stored tables, or a folder written by archive"
        },
        "names": {"help": "a file with one author on each line"},
        "references": {
            "help": "a file with t1_<comment id> or t3_<post id> on each line"
        },
        "--authors": {"help": "only the authors in this file, one on each line"},
        "--kind": {"choices": kinds, "help": "only this kind instead of both"},
        "--strict": {
            **switch,
            "help": "fail on a malformed line instead of setting it aside",
        },
        "--single-file": {
            "action": BooleanOptionalAction,
            "default": True,
            "help": "join the parts of each output into a plain file (default), or leave a folder",
        },
        "--stored": {
            **switch,
            "help": "read the stored tables instead of the cleaned files",
        },
        "--raw": {**switch, "help": "read the raw dumps"},
        "--load-id": {"help": "a name that makes a repeat of this load do nothing"},
        "--size": {"type": int, "default": HEAD_SIZE, "help": "records per sample"},
        "--arg": {**assignments, "help": "a parameter of the query or report"},
        "--conf": {**assignments, "help": "a Spark setting, such as the memory to use"},
        "--master": {"help": "the Spark master, if not set by spark-submit"},
        "--output": {
            "help": "write Parquet here, or TSV if it ends in .tsv, instead of printing"
        },
        "--then": {"choices": list(_ROUTES), "help": "the route to continue on"},
        "--interval": {"help": "keep watching at this interval, such as '5 minutes'"},
        "--to": {"required": True, "help": "the folder to write to"},
    }


def _assignment(text: str) -> tuple[str, str]:
    """``name=value``. The value stays text, so an author called 007 is not taken for 7."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _moment(text: str) -> int:
    """The epoch seconds of an ISO date or time, which is in UTC unless it says otherwise."""
    moment = datetime.fromisoformat(text)
    return int(moment.replace(tzinfo=moment.tzinfo or UTC).timestamp())


def _get_selected_kinds(args: Namespace) -> list[RecordKind]:
    return [kind for kind in KINDS if args.kind in (None, kind.name)]


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output is None:
        result.show(truncate=40)
    elif args.output.endswith(".tsv"):
        write_tsv(result, args.output, single_file=args.single_file)
    else:
        replace_table(result, args.output)
