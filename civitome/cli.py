"""Run the jobs from a shell. The master and all other Spark settings come from the deployment."""

import argparse
import pkgutil
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from civitome.analysis.reuse_costs import compare_reuse_costs, reuse_costs_from_sources
from civitome.books.catalogue import run_catalogue_job
from civitome.books.ratings import run_rating_job
from civitome.books.records import run_generator
from civitome.plans.reuse import ReuseMode
from civitome.quality.ingest import (
    catalogue_load,
    city_load,
    check_catalogue_lines,
    check_city_lines,
)
from civitome.regional.job import read_rollup_fields, run_regional_job
from civitome.regional.publishing import ReportPublisher
from civitome.sources.generator import DEFAULT_BASE_YEAR, DEFAULT_SEED
from civitome.sources.line_archive import archive_files
from civitome.streaming.books import BooksWithMainAuthor, DailyRatings, RatingCounts
from civitome.streaming.cities import LatestCityFigures, StateRollup

_MAX_DISPLAY_ROWS = 100

_LOADS = {
    "cities": (city_load, check_city_lines),
    "catalogue": (catalogue_load, check_catalogue_lines),
}

_STREAMS = {
    "state-rollup": StateRollup,
    "city-figures": LatestCityFigures,
    "rating-counts": RatingCounts,
    "daily-ratings": DailyRatings,
    "main-authors": BooksWithMainAuthor,
}


def regional(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the nine state reports on a folder of city files."""
    options = {"infer_types": not args.declared_types, "by_header": args.by_header}
    _show_results(
        run_regional_job(spark, args.input, args.mode, args.checkpoint_dir, **options)
    )


def ratings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the 5 ratings per language and per year in a Parquet table of book records."""
    _show_results(
        run_rating_job(spark.read.parquet(args.input), args.mode, args.checkpoint_dir)
    )


def authors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a folder of catalogue files as a Parquet table with each book's main author."""
    run_catalogue_job(spark, args.input).write.parquet(args.output)


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write synthetic book records, drawn from a Parquet table of word lists."""
    run_generator(
        spark.read.parquet(args.input), args.count, args.seed, args.base_year
    ).write.parquet(args.output)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the reports on a folder of city files as tables, or finish an interrupted publication."""
    publication = ReportPublisher(spark, args.output)
    written = publication.publish(
        lambda: read_rollup_fields(spark, args.input, args.by_header)
    )
    print(f"published: {', '.join(written) or 'nothing new'}")


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of files as a typed table with a quarantine, and print the number of lines per verdict."""
    load, check = _LOADS[args.kind]
    stored = load(spark, args.output).write(check(archive_files(spark, args.input)))
    _show_results({"verdicts": stored.groupBy("verdict").count().orderBy("verdict")})


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current with the files that land in a folder."""
    _STREAMS[args.stream](spark, args.input, args.output).start(
        args.interval
    ).awaitTermination()


def costs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print what each reuse mode costs on a folder of input tables."""
    measure = reuse_costs_from_sources if args.from_sources else compare_reuse_costs
    _show_results({"costs": measure(spark, args.input, args.repeats)})


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any query on a folder of input tables, and print its first rows or write all of them."""
    result = args.function(spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show_results({args.function.__name__: result})


def _query_named(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"{__package__}.{name}")
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from error


def _show_results(results: Mapping[str, DataFrame]) -> None:
    for name, rows in results.items():
        print(name)
        rows.show(_MAX_DISPLAY_ROWS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="civitome", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, *paths: str, **choices: Mapping) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for name, values in choices.items():
            options.add_argument(name, choices=list(values))
        for name in paths:
            options.add_argument(name)
        return options

    def add_reuse(options: argparse.ArgumentParser, default: ReuseMode) -> None:
        options.add_argument(
            "--mode", choices=[mode.value for mode in ReuseMode], default=default.value
        )
        options.add_argument(
            "--checkpoint-dir", help="a shared folder; by default spark.checkpoint.dir"
        )

    def add_by_header(options: argparse.ArgumentParser) -> None:
        options.add_argument(
            "--by-header",
            action="store_true",
            help="find fields by header name, not by position",
        )

    options = add(regional, "input")
    add_by_header(options)
    add_reuse(options, ReuseMode.CHECKPOINT)
    options.add_argument(
        "--declared-types",
        action="store_true",
        help="skip the pass that infers the types",
    )
    add_reuse(add(ratings, "input"), ReuseMode.CACHE)
    add(authors, "input", "output")
    options = add(generate, "input", "output")
    options.add_argument("--count", type=int, required=True)
    options.add_argument("--seed", type=int, default=DEFAULT_SEED)
    options.add_argument("--base-year", type=int, default=DEFAULT_BASE_YEAR)
    add_by_header(add(publish, "input", "output"))
    add(ingest, "input", "output", kind=_LOADS)
    options = add(watch, "input", "output", stream=_STREAMS)
    options.add_argument(
        "--interval",
        help='such as "1 minute"; without it, stop after the files that are there',
    )
    options = add(costs, "input")
    options.add_argument("--repeats", type=int, default=3)
    options.add_argument(
        "--from-sources",
        action="store_true",
        help="parse city files and generate the records",
    )
    options = add(query)
    options.add_argument(
        "function",
        type=_query_named,
        help="such as analysis.distribution.gdp_inequality",
    )
    options.add_argument("input")
    options.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command."""
    args = _build_parser().parse_args(argv)
    args.command(
        SparkSession.builder.appName(f"civitome {args.command.__name__}").getOrCreate(),
        args,
    )
