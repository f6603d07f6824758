"""Command-line interface: ``python -m matinee JOB --input FOLDER --output FOLDER``."""

import sys
from argparse import (
    ArgumentDefaultsHelpFormatter,
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
)
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from matinee.operators import als
from matinee.operators.catalogue import GENRES
from matinee.operators.content import N_BUCKETS
from matinee.operators.evaluation import (
    FACTOR_CHOICES,
    REG_CHOICES,
    TUNING_ITERATIONS,
    grid,
)
from matinee.operators.least_squares import Hyperparameters
from matinee.operators.neighbours import Neighbours
from matinee.operators.realtime import Recommender
from matinee.plans import content, merge, offline, realtime
from matinee.plans.comparison import run_comparison
from matinee.plans.load import (
    FORMATS,
    Delivery,
    MalformedDelivery,
    run_load,
    search_corpus,
)
from matinee.plans.statistics import run_statistics
from matinee.plans.system import run_system
from matinee.plans.transfer import STORED_TABLES, run_transfer
from matinee.schemas import TABLES
from matinee.session import build_session
from matinee.sources.tables import Warehouse
from matinee.sources.text import read_lines
from matinee.sources.topic import Topic, as_messages
from matinee.streaming import history, ingest, statistics
from matinee.streaming.batches import BATCH_INTERVAL
from matinee.streaming.recommender import start_history_recommender

Job = Callable[[Warehouse, Warehouse, Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session(f"matinee {args.name}")
    source = Warehouse(spark, args.input, args.input_format, dict(args.input_option))
    target = Warehouse(spark, args.output, args.output_format, dict(args.output_option))
    try:
        args.job(source, target, args)
    except MalformedDelivery as exc:
        raise SystemExit(f"matinee {args.name}: {exc}") from None


def load_job(source: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Load the movie, rating and tag files into typed tables and the search corpus."""
    corpus = search_corpus(target, args.search_format, dict(args.search_option))
    run_load(_build_delivery(source, args, *FORMATS), target, corpus)
    target.read("load_report").show()


def transfer_job(source: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Copy stored tables without loss to another location or format."""
    run_transfer(source, target, args.tables)


def merge_job(source: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Merge delivered movies, ratings or both into the catalogue and the totals per movie."""
    provided_files = [name for name in merge.MERGED_FILES if getattr(args, name)]
    delivery = _build_delivery(source, args, *(provided_files or merge.MERGED_FILES))
    merge.run_merge(source, delivery, args.number, target)


def statistics_job(source: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Store rating counts, monthly counts, mean scores and the best movies per genre."""
    run_statistics(source, target, args.genres)


def offline_job(source: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Train the factor model; store its vectors, users' top movies and movies' neighbours."""
    hyperparams = Hyperparameters(args.factors, args.reg)
    factors = offline.run_offline(
        source, target, hyperparams, args.iterations, args.seed, args.max_neighbours
    )
    offline.store_factors(factors, target)


def tune_job(source: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Choose the number of factors and the regularisation by hold-out error."""
    run = offline.run_tuned if args.refit else offline.run_tuning
    run(source, target, grid(args.factors, args.reg), args.iterations, args.seed)
    target.read("tuning_report").orderBy("rmse", "n_factors", "reg").show()


def content_job(source: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Store each movie's TF-IDF vector of genres, and if asked its neighbours."""
    content.run_content_features(source, target, args.buckets)
    if args.neighbours:
        content.run_content_neighbours(
            source, target, args.buckets, args.max_neighbours
        )


def compare_job(source: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Measure how well each recommender foresees the likes in the rating messages."""
    run_comparison(source, target, args.factors)
    target.read("comparison_report").orderBy("recommender").show()


def backfill_job(source: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Give every user a live list from their history, before the stream first starts."""
    neighbours = _neighbours(source, target, args)
    if not realtime.run_backfill(source, target, neighbours, keyed=not args.unkeyed):
        print(
            "Nothing was backfilled: the output already has live lists.",
            file=sys.stderr,
        )


def realtime_job(source: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Replace a user's list whenever they rate a movie."""
    neighbours = _neighbours(source, target, args)
    messages = (
        _build_topic(source, args).records()
        if args.unkeyed
        else _read_message_stream(source, args)
    )
    if args.own_history:
        recommender = Recommender(neighbours)
        ratings = source.read("ratings")
        query = start_history_recommender(
            messages, recommender, ratings, target, args.interval
        )
    else:
        query = realtime.serve(source, target, neighbours, messages, args.interval)
    query.awaitTermination()


def consume_job(source: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Keep a log, a statistic or the users' histories current from the rating topic."""
    start, *tables = _CONSUMERS[args.table]
    inputs = [source.read(name) for name in tables]
    start(
        _read_message_stream(source, args), *inputs, target, interval=args.interval
    ).awaitTermination()


def end_to_end_job(source: Warehouse, target: Warehouse, args: Namespace) -> None:
    """Load, compute statistics, train, and then serve the rating topic."""
    delivery = _build_delivery(source, args, *FORMATS)
    messages = _read_message_stream(source, args)
    recent_lists = source.table("recent_lists")
    run_system(
        delivery, messages, recent_lists, target, args.interval
    ).awaitTermination()


# Each consumer's start function, followed by the static tables it takes after the message stream.
_CONSUMERS = {
    "events": (ingest.start_ingest,),
    "monthly-counts": (statistics.start_monthly_counts,),
    "movie-totals": (statistics.start_movie_totals, "ratings"),
    "genre-lists": (statistics.start_genre_lists, "movies", "ratings"),
    "recent-ratings": (history.start_recent_ratings,),
    "user-history": (history.start_user_history, "ratings"),
}


def _build_delivery(source: Warehouse, args: Namespace, *names: str) -> Delivery:
    def read_input(name: str) -> DataFrame:
        text_file = getattr(args, name)
        return read_lines(source.spark, text_file) if text_file else source.read(name)

    return Delivery({name: read_input(name) for name in names}, args.strict)


def _neighbours(source: Warehouse, target: Warehouse, args: Namespace) -> Neighbours:
    if args.neighbours == "factors":
        return realtime.rebuild_factor_neighbours(source, target, args.factors)
    if args.neighbours == "genres":
        return realtime.build_genre_neighbours(source)
    return realtime.load_stored_neighbours(source)


def _build_topic(source: Warehouse, args: Namespace) -> Topic:
    options = dict(args.topic_option)
    if args.kafka:
        return Topic.on_kafka(source.spark, args.kafka, args.topic, options)
    table = source.table("topic_records")
    return Topic(
        source.spark, table.location, table.format, {**table.options, **options}
    )


def _read_message_stream(source: Warehouse, args: Namespace) -> DataFrame:
    if args.kafka:
        return as_messages(_build_topic(source, args).records())
    return source.table("rating_messages").stream(**dict(args.topic_option))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _add_key_value_option(parser: ArgumentParser, store: str, help_text: str) -> None:
    parser.add_argument(
        f"--{store}-option",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=VALUE",
        help=f"{help_text}; may be repeated",
    )


def _add_store_options(
    parser: ArgumentParser, store: str, format: str = "parquet"
) -> None:
    parser.add_argument(
        f"--{store}-format", default=format, help="any Spark data source"
    )
    _add_key_value_option(
        parser, store, "an option of that source, with {table} for the table's name"
    )


def _add_delivery_options(
    parser: ArgumentParser, names: Iterable[str] = FORMATS
) -> None:
    for name in names:
        flag = f"--{name.removesuffix('_lines')}s"
        help_text = f"a text file to read in place of the input's {name} table"
        parser.add_argument(flag, dest=name, metavar="FILE", help=help_text)
    parser.add_argument(
        "--strict", action="store_true", help="fail on any malformed line"
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--kafka", metavar="SERVERS", help="read in place of rating_messages"
    )
    parser.add_argument("--topic", default="recommender", help="the Kafka topic")
    _add_key_value_option(
        parser, "topic", "an option of the topic's reader, such as a batch limit"
    )
    parser.add_argument(
        "--interval", default=BATCH_INTERVAL, help="the time between batches"
    )
    parser.add_argument(
        "--catch-up",
        dest="interval",
        action="store_const",
        const=None,
        help="stop after the messages that are there",
    )


def _add_neighbour_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--neighbours",
        choices=("stored", "factors", "genres"),
        default="stored",
        help="take them from movie_neighbours, movie_factors or movies",
    )
    parser.add_argument(
        "--factors",
        type=int,
        default=Hyperparameters.n_factors,
        help="the size of movie_factors",
    )


def _add_recommender_options(parser: ArgumentParser) -> None:
    add_arg = parser.add_mutually_exclusive_group().add_argument
    add_arg(
        "--own-history", action="store_true", help="work without the recent_lists table"
    )
    add_arg(
        "--unkeyed",
        action="store_true",
        help="order Kafka or topic_records by arrival time",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="matinee", description="Movie recommendation jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", required=True)

    def add_job(
        name: str, job: Job, *option_adders: Callable[[ArgumentParser], None]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=True, help="the folder of tables to read"
        )
        _add_store_options(subparser, "input")
        subparser.add_argument(
            "--output", required=True, help="the folder of tables to write"
        )
        _add_store_options(subparser, "output")
        for add_options in option_adders:
            add_options(subparser)
        return subparser.add_argument

    add_job(
        "load",
        load_job,
        _add_delivery_options,
        partial(_add_store_options, store="search", format="json"),
    )

    add_arg = add_job("transfer", transfer_job)
    add_arg(
        "--tables",
        nargs="+",
        choices=TABLES,
        default=STORED_TABLES,
        metavar="NAME",
        help="to copy",
    )

    add_arg = add_job(
        "merge", merge_job, partial(_add_delivery_options, names=merge.MERGED_FILES)
    )
    add_arg("--number", type=int, required=True, help="the delivery's number, from 1")

    add_arg = add_job("statistics", statistics_job)
    add_arg("--genres", nargs="+", default=GENRES, help="the genres to rank")

    add_arg = add_job("offline", offline_job)
    add_arg(
        "--factors",
        type=int,
        default=Hyperparameters.n_factors,
        help="factors per vector",
    )
    add_arg(
        "--reg",
        type=float,
        default=Hyperparameters.reg,
        help="regularisation per rating",
    )
    add_arg(
        "--iterations", type=int, default=als.ITERATIONS, help="passes over both sides"
    )
    add_arg("--seed", type=int, default=als.SEED, help="of the starting vectors")
    add_arg("--max-neighbours", type=int, help="keep only a movie's best neighbours")

    add_arg = add_job("tune", tune_job)
    add_arg(
        "--factors",
        type=int,
        nargs="+",
        default=FACTOR_CHOICES,
        help="factor counts to try",
    )
    add_arg(
        "--reg",
        type=float,
        nargs="+",
        default=REG_CHOICES,
        help="regularisations to try",
    )
    add_arg(
        "--iterations",
        type=int,
        default=TUNING_ITERATIONS,
        help="passes over both sides",
    )
    add_arg(
        "--seed",
        type=int,
        default=als.SEED,
        help="of the split and the starting vectors",
    )
    add_arg(
        "--refit",
        action="store_true",
        help="refit the winner and store users' top movies",
    )

    add_arg = add_job("content", content_job)
    add_arg(
        "--buckets", type=int, default=N_BUCKETS, help="hash buckets for genre tokens"
    )
    add_arg(
        "--neighbours", action="store_true", help="also store each movie's neighbours"
    )
    add_arg("--max-neighbours", type=int, help="keep only a movie's best neighbours")

    add_arg = add_job("compare", compare_job)
    add_arg(
        "--factors",
        type=int,
        default=Hyperparameters.n_factors,
        help="factors per vector",
    )

    add_arg = add_job("backfill", backfill_job, _add_neighbour_options)
    add_arg(
        "--unkeyed", action="store_true", help="fill the table of realtime --unkeyed"
    )

    add_job(
        "realtime",
        realtime_job,
        _add_neighbour_options,
        _add_stream_options,
        _add_recommender_options,
    )

    add_arg = add_job("follow", consume_job, _add_stream_options)
    add_arg("table", choices=_CONSUMERS, help="what to keep current")

    add_job("system", end_to_end_job, _add_delivery_options, _add_stream_options)
    return parser
