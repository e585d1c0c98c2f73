"""Command-line interface. Exits with 0 on success, or prints an error and exits with 1 on failure."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from bibliomill.jobs import catalog, running_totals, word_count
from bibliomill.jobs.analysis import CorpusAnalysis
from bibliomill.jobs.current_catalog import CatalogHistory, CurrentCatalog
from bibliomill.jobs.influence import InfluenceNetwork
from bibliomill.jobs.similarity import similar_books
from bibliomill.operators.catalog import REQUIRED_FIELDS
from bibliomill.operators.degrees import TOP_AUTHORS
from bibliomill.operators.influence import WINDOW_YEARS
from bibliomill.operators.similarity import DEFAULT_TARGET, TOP_BOOKS
from bibliomill.operators.tfidf import MIN_DOC_FREQ, VOCABULARY_SIZE
from bibliomill.operators.word_count import count_words
from bibliomill.plans import named_queries
from bibliomill.session import CHECKPOINT_DIR_KEY, build_session
from bibliomill.sources.folders import (
    INPUT_FORMATS,
    ReadOptions,
    read_books,
    read_lines,
)
from bibliomill.sources.tables import SCHEMAS, write_table
from bibliomill.streaming.base import StreamJob
from bibliomill.streaming.lines import DailyTopWords, RunningWordCount
from bibliomill.streaming.updates import (
    DateSuccess,
    LibraryTotals,
    NewAuthorYears,
    SimilarityAlerts,
)
from bibliomill.streaming.uploads import UploadCatalog

Command = Callable[[SparkSession, argparse.Namespace], None]

_BOOKS_ARG_HELP = "a Parquet table of (file_path, text), a folder of books, or a pattern such as 'books/*.txt'"
_INCREMENTAL_TABLES = {
    "catalog": CurrentCatalog,
    "history": CatalogHistory,
    "word-counts": partial(
        running_totals.RunningTotals, measure=running_totals.WORD_COUNTS
    ),
    "term-statistics": partial(
        running_totals.RunningTotals, measure=running_totals.TERM_STATISTICS
    ),
    "author-years": partial(
        running_totals.RunningTotals, measure=running_totals.BOOKS_BY_AUTHOR_AND_YEAR
    ),
}
_STANDALONE_STREAM_JOBS = {
    "word-count": RunningWordCount,
    "daily-top-words": DailyTopWords,
    "upload-catalog": UploadCatalog,
    "date-success": DateSuccess,
}
_LIBRARY_STREAM_JOBS = {
    "catalog-counts": LibraryTotals,
    "alerts": SimilarityAlerts,
    "author-years": NewAuthorYears,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("bibliomill").setLevel(logging.INFO)
    if options.command is None:
        _list_queries()
        return 0
    spark_conf = (
        {CHECKPOINT_DIR_KEY: options.shared_folder} if options.shared_folder else {}
    )
    try:
        options.command(spark or build_session(options.master, spark_conf), options)
    except (OSError, ValueError, PySparkException) as error:
        print(f"bibliomill: {error}", file=sys.stderr)
        return 1
    return 0


def _cmd_word_count(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count words into a folder of sorted word<TAB>count lines."""
    cleaning_options = {
        "strip_punctuation": not options.raw,
        "lowercase": options.lowercase,
    }
    read_options = {
        "max_split_bytes": options.max_split_bytes,
        "input_format": options.input_format,
    }
    if options.restartable or options.replace:
        job = word_count.RestartableWordCount(spark, options.output)
        job.run(
            count_words(
                read_lines(spark, options.input, **read_options), **cleaning_options
            ),
            options.replace,
        )
        print(f"Wrote {job.finished_folder()}")
    else:
        word_count.run_word_count(
            spark, options.input, options.output, **cleaning_options, **read_options
        )
        print(f"Wrote {options.output}")


def _cmd_merge_counts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the output folders of several word counts into one."""
    word_count.merge_count_folders(
        spark, options.inputs, options.output, options.rejects
    )
    print(f"Wrote {options.output}")


def _cmd_catalog(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store every book's header fields as a table."""
    _show(
        catalog.write_catalog(
            spark, options.input, options.output, **_get_read_options(options)
        )
    )


def _cmd_validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write valid books and quarantine those missing a required header field."""
    validated_df = catalog.validate_books(
        spark,
        options.input,
        options.output,
        options.require,
        **_get_read_options(options),
    )
    _show(
        validated_df.groupBy("accepted", "missing_fields")
        .count()
        .orderBy("missing_fields")
    )


def _cmd_metadata_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report corpus size, date parsing success, years, languages and mean title length."""
    report = catalog.metadata_report(
        spark, options.input, options.output, **_get_read_options(options)
    )
    report.summary.show(vertical=True)
    _show(report.earliest_years.orderBy("position"))
    _show(report.top_languages.orderBy("position"))


def _similar_books(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the books most similar to a target book."""
    similar_df = similar_books(
        spark,
        options.input,
        options.target,
        options.top,
        options.vocab_size,
        options.min_df,
        **_get_read_options(options),
    )
    _show(similar_df.orderBy("position"))


def _cmd_author_influence(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report the size of the network, and list the most influential and the most influenced authors."""
    network = InfluenceNetwork(
        spark, options.input, options.window, **_get_read_options(options)
    )
    network.report().show(vertical=True)
    _show(network.rankings(options.top).orderBy("ranking", "position"))


def _cmd_analyze(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run all analyses and write the results to one folder, or resume an interrupted run."""
    analysis = CorpusAnalysis(
        spark,
        options.input,
        options.output,
        options.target,
        options.window,
        **_get_read_options(options),
    )
    analysis.run()
    _show(analysis.control_totals())


def _cmd_update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge one change feed batch into an incremental table, initializing the table if needed."""
    books_df = read_books(spark, options.books, **_get_read_options(options))
    updates_df = spark.read.schema(SCHEMAS["book_updates"]).parquet(options.updates)
    table = _INCREMENTAL_TABLES[options.table](options.folder, books_df)
    table.start()
    table.apply(options.batch or options.updates, updates_df)
    _show(table.current())


def _cmd_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start or resume a streaming job over the files that arrive in a folder."""
    job = _create_stream_job(spark, options)
    stream_df = job.watch(options.inbox, options.state_partitions)
    if options.every:
        job.start(stream_df, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(stream_df)
    _show(job.result())


def _create_stream_job(spark: SparkSession, options: argparse.Namespace) -> StreamJob:
    if options.job in _STANDALONE_STREAM_JOBS:
        return _STANDALONE_STREAM_JOBS[options.job](spark, options.folder)
    if options.books is None:
        raise ValueError(
            f"{options.job} compares with the library; name it with --books."
        )
    return _LIBRARY_STREAM_JOBS[options.job](
        spark,
        options.folder,
        read_books(spark, options.books, **_get_read_options(options)),
    )


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over a folder of library tables."""
    result_df = named_queries()[options.name](spark, options.data_dir)
    _show(write_table(result_df, options.output) if options.output else result_df)


def _get_read_options(options: argparse.Namespace) -> ReadOptions:
    return {
        "min_partitions": options.min_partitions,
        "input_format": options.input_format,
    }


def _list_queries() -> None:
    for name, query in named_queries().items():
        print(f"{name:30} {inspect.getdoc(query)}")


def _show(df: DataFrame) -> None:
    df.show(100, truncate=100)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bibliomill", description="Analyze a library of e-books on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't give one"
    )
    parser.add_argument(
        "--shared-folder",
        help=f"scratch space that all executors reach ({CHECKPOINT_DIR_KEY})",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Command, **positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional, description in positionals.items():
            subparser.add_argument(positional, help=description)
        return subparser

    count_parser = add_command(
        "word-count",
        _cmd_word_count,
        input="a text file, a folder of them or a table of lines",
        output="a new folder",
    )
    count_parser.add_argument("--raw", action="store_true", help="keep punctuation")
    count_parser.add_argument(
        "--lowercase", action="store_true", help="ignore ASCII case"
    )
    count_parser.add_argument(
        "--max-split-bytes", type=int, help="the largest input of one task"
    )
    count_parser.add_argument(
        "--restartable",
        action="store_true",
        help="allow a rerun into the folder after a stop",
    )
    count_parser.add_argument(
        "--replace", action="store_true", help="supersede a finished restartable output"
    )

    merge_parser = add_command("merge-counts", _cmd_merge_counts)
    merge_parser.add_argument("inputs", nargs="+", help="word count output folders")
    merge_parser.add_argument(
        "--output", required=True, help="a new folder for the merged counts"
    )
    merge_parser.add_argument(
        "--rejects", required=True, help="a new folder for malformed lines"
    )

    catalog_parser = add_command(
        "catalog", _cmd_catalog, input=_BOOKS_ARG_HELP, output="a new folder"
    )

    validate_parser = add_command(
        "validate", _cmd_validate, input=_BOOKS_ARG_HELP, output="a new folder"
    )
    validate_parser.add_argument(
        "--require",
        nargs="+",
        default=REQUIRED_FIELDS,
        help="the fields that a book must have",
    )

    report_parser = add_command(
        "metadata-report", _cmd_metadata_report, input=_BOOKS_ARG_HELP
    )
    report_parser.add_argument("--output", help="a new folder for the three tables")

    similar_parser = add_command("similar-books", _similar_books, input=_BOOKS_ARG_HELP)
    similar_parser.add_argument(
        "--top", type=int, default=TOP_BOOKS, help="how many books to list"
    )
    similar_parser.add_argument(
        "--vocab-size",
        type=int,
        default=VOCABULARY_SIZE,
        help="how many terms to compare by",
    )
    similar_parser.add_argument(
        "--min-df",
        type=int,
        default=MIN_DOC_FREQ,
        help="in how many books a term must occur",
    )

    influence_parser = add_command(
        "author-influence", _cmd_author_influence, input=_BOOKS_ARG_HELP
    )
    influence_parser.add_argument(
        "--top", type=int, default=TOP_AUTHORS, help="how many authors to list"
    )

    analyze_parser = add_command(
        "analyze",
        _cmd_analyze,
        input=_BOOKS_ARG_HELP,
        output="a new folder, or that of a stopped run",
    )
    for subparser in (similar_parser, analyze_parser):
        subparser.add_argument(
            "--target", default=DEFAULT_TARGET, help="the target book's file name"
        )
    for subparser in (influence_parser, analyze_parser):
        subparser.add_argument(
            "--window",
            type=int,
            default=WINDOW_YEARS,
            help="the years that influence lasts",
        )

    update_parser = add_command("update", _cmd_update)
    update_parser.add_argument("table", choices=_INCREMENTAL_TABLES)
    update_parser.add_argument("folder", help="where the table is kept")
    update_parser.add_argument(
        "--books",
        required=True,
        help=f"the library before any update: {_BOOKS_ARG_HELP}",
    )
    update_parser.add_argument(
        "--updates", required=True, help="a Parquet table of this batch's updates"
    )
    update_parser.add_argument(
        "--batch", help="the batch's name, by default its path; a known one is skipped"
    )

    stream_parser = add_command("stream", _cmd_stream)
    stream_parser.add_argument(
        "job", choices=[*_STANDALONE_STREAM_JOBS, *_LIBRARY_STREAM_JOBS]
    )
    stream_parser.add_argument("inbox", help="the folder in which the input arrives")
    stream_parser.add_argument(
        "folder", help="where the job keeps its checkpoint and result"
    )
    stream_parser.add_argument(
        "--books",
        help=f"the library, for the jobs that compare with it: {_BOOKS_ARG_HELP}",
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute'; else stop when caught up",
    )
    stream_parser.add_argument(
        "--state-partitions",
        type=int,
        help="the tasks that share the state; fixed at the first start",
    )

    book_input_parsers = (
        catalog_parser,
        validate_parser,
        report_parser,
        similar_parser,
        influence_parser,
        analyze_parser,
        update_parser,
        stream_parser,
    )
    for subparser in book_input_parsers:
        subparser.add_argument(
            "--min-partitions", type=int, help="the fewest tasks to read the books with"
        )
    for subparser in (count_parser, *book_input_parsers):
        subparser.add_argument(
            "--input-format",
            choices=INPUT_FORMATS,
            help="if the files' suffixes don't tell",
        )

    query_parser = add_command("query", _cmd_query)
    query_parser.add_argument(
        "name",
        choices=named_queries(),
        metavar="name",
        help="see the 'queries' command",
    )
    query_parser.add_argument("data_dir", help="the folder of the tables")
    query_parser.add_argument("--output", help="a new folder for the result as Parquet")

    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        command=None
    )
    return parser
