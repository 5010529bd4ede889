"""Mine and cluster basket files: text with one 'name,item,item,...' line per basket."""

import argparse
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from trug.functions.rendering import format_report_line
from trug.jobs import analysis, classes, reports, vectors
from trug.operators.summaries import create_local_df
from trug.plans.catalogue import QUERIES
from trug.session import build_session
from trug.sources.regions import NORTH_AMERICA
from trug.sources.store import write_table
from trug.workspace import new_scratch_path, temporary_tables

ARGUMENTS = {
    "path": {
        "help": "a basket file or a folder of them; for distances and clustering, also prepared vectors"
    },
    "name": {"help": "a basket's name"},
    "item": {"help": "a listed item"},
    "other": {"help": "another listed item"},
    "folder": {"help": "the folder for the result tables"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "tables": {"help": "the folder with the input tables"},
    "-n": {"type": int, "default": 15, "help": "rows to report (default: %(default)s)"},
    "-k": {
        "type": int,
        "default": 10,
        "help": "number of clusters (default: %(default)s)",
    },
    "--seed": {
        "type": int,
        "default": 123,
        "help": "decides the starting centres (default: %(default)s)",
    },
    "--support": {
        "type": float,
        "default": 0.1,
        "help": "least share of baskets (default: %(default)s)",
    },
    "--confidence": {
        "type": float,
        "default": 0.3,
        "help": "least confidence of a rule (default: %(default)s)",
    },
    "--points": {
        "type": lambda file: (
            NORTH_AMERICA
            if file == "north-america"
            else Path(file).read_text("utf-8").split()
        ),
        "metavar": "FILE",
        "help": "a local file that lists the items to use, in order, or 'north-america' (default: all items)",
    },
    "--encoding": {
        "default": "utf-8",
        "choices": ["utf-8", "iso-8859-1"],
        "help": "of the basket files",
    },
    "--output": {"help": "a new path at which to store the result"},
}
MINING_ARGS = ["path", "-n", "--support", "--confidence", "--output", "--encoding"]
CLUSTERING_ARGS = ["path", "--points", "-k", "--seed", "--encoding"]


def _print_report(df: DataFrame, order_col: str, hide_order: bool = False) -> None:
    """Print a small result DataFrame as report lines, sorted by ``order_col``."""
    output_cols = [
        name for name in df.columns if not (hide_order and name == order_col)
    ]
    for (line,) in (
        df.orderBy(order_col)
        .select(format_report_line(df, *output_cols))
        .toLocalIterator()
    ):
        print(line)


def first_baskets(**arguments) -> None:
    """Show the first baskets with their line numbers."""
    _print_report(reports.first_baskets(build_session(), **arguments), "id")


def itemsets(**arguments) -> None:
    """Show the largest and most frequent itemsets."""
    _print_report(
        reports.top_itemsets(build_session(), **arguments), "rank", hide_order=True
    )


def rules(**arguments) -> None:
    """Show the longest and most confident association rules."""
    _print_report(
        reports.top_rules(build_session(), **arguments), "rank", hide_order=True
    )


def interests(**arguments) -> None:
    """Show the longest and most interesting association rules."""
    _print_report(
        reports.top_interests(build_session(), **arguments), "rank", hide_order=True
    )


def contains(name: str, item: str, output: str | None, **arguments) -> None:
    """Store the item vectors, and say whether a basket holds an item."""
    spark = build_session()
    probe_df = create_local_df(spark, [(name, item)], "name string, point string")
    result_df = vectors.lookup_membership(
        spark,
        probes=probe_df,
        output=output or new_scratch_path(spark, "vectors"),
        **arguments
    )
    print(result_df.first()["present"])


def prepare(folder: str, **arguments) -> None:
    """Store the item vectors, for measuring and clustering without the basket files."""
    vectors.prepare_vectors(build_session(), output=folder, **arguments)


def distance(item: str, other: str, **arguments) -> None:
    """Show the squared distance between two items."""
    spark = build_session()
    pair_df = create_local_df(spark, [(item, other)], "point_a string, point_b string")
    print(vectors.pair_distances(spark, pairs=pair_df, **arguments).first()["dist2"])


def centres(points: Sequence[str] | None, **arguments) -> None:
    """Show the starting centres that a seed draws from a list, by default the North American regions."""
    print(*classes.get_initial_centroids(points or NORTH_AMERICA, **arguments))


def first_classes(**arguments) -> None:
    """Group the items by their nearest starting centre."""
    _print_report(
        classes.first_classes(build_session(), **arguments), "cluster", hide_order=True
    )


def kmeans(**arguments) -> None:
    """Cluster the items by k-means."""
    _print_report(
        classes.kmeans_classes(build_session(), **arguments).select(
            "cluster", "members"
        ),
        "cluster",
    )


def analyse(folder: str, **arguments) -> None:
    """Store baskets, itemsets, rules, vectors and classes; after a stop, make only what is missing."""
    _print_report(
        analysis.run_analysis(build_session(), output=folder, **arguments),
        "output_name",
    )


def run(query: str, tables: str, output: str | None) -> None:
    """Run a ready-made query; store its rows as Parquet, or show the first."""
    result_df = QUERIES[query](build_session(), tables)
    if output is None:
        result_df.show(truncate=80)
    else:
        write_table(result_df, output)


COMMANDS: dict[Callable[..., None], list[str]] = {
    first_baskets: ["path", "-n", "--output", "--encoding"],
    itemsets: MINING_ARGS,
    rules: MINING_ARGS,
    interests: MINING_ARGS,
    contains: ["path", "name", "item", "--points", "--output", "--encoding"],
    prepare: ["path", "folder", "--points", "--encoding"],
    distance: ["path", "item", "other", "--points", "--encoding"],
    centres: ["--points", "-k", "--seed"],
    first_classes: CLUSTERING_ARGS,
    kmeans: [*CLUSTERING_ARGS, "--output"],
    analyse: [*CLUSTERING_ARGS, "folder", "--support", "--confidence"],
    run: ["query", "tables", "--output"],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command named in ``argv``."""
    parser = argparse.ArgumentParser(prog="trug", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **ARGUMENTS[name])
    try:
        arguments = vars(parser.parse_args(argv))
        with temporary_tables():
            arguments.pop("command")(**arguments)
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as exc:
        parser.error(str(exc))
