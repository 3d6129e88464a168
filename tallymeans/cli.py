"""Run a job on text files and print its report, or run a named query on a directory of tables."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from functools import partial

from tallymeans.functions.draws import DEFAULT_SEED
from tallymeans.plans import jobs
from tallymeans.queries.catalog import get_named_queries
from tallymeans.session import create_session_builder
from tallymeans.sources.folders import new_work_path
from tallymeans.sources.text import read_lines


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="tallymeans", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    _add_job_commands(subparsers)
    _add_query_commands(subparsers)
    arguments = vars(parser.parse_args(argv))
    arguments.pop("run")(**arguments)


def _run_job(
    job: Callable[..., jobs.JobOutput], output_path: str | None, **arguments
) -> None:
    spark = create_session_builder().getOrCreate()
    output = job(
        spark, output_path=output_path or new_work_path(spark, "job"), **arguments
    )
    for row in read_lines(spark, output.report_path).toLocalIterator():
        print(row.line)
    if output.rejected is not None and (n_rejected := output.rejected.count()):
        hint = (
            f"see {output_path}/records"
            if output_path
            else "pass --output to keep them"
        )
        print(f"warning: lines set aside: {n_rejected}; {hint}", file=sys.stderr)


def _run_query(name: str, data_dir: str, output_path: str | None, **options) -> None:
    query = get_named_queries()[name]
    if unknown := options.keys() - inspect.signature(query).parameters.keys():
        sys.exit(f"{name} has no option {', '.join(sorted(unknown))}")
    result = query(create_session_builder().getOrCreate(), data_dir, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=100)


def _list_queries() -> None:
    for name, query in get_named_queries().items():
        print(f"{name}: {_docstring_summary(query)}")


def _add_job_commands(subparsers) -> None:
    def add_command(
        name: str, job: Callable[..., jobs.JobOutput]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_docstring_summary(job), description=_docstring_summary(job)
        )
        subparser.set_defaults(run=partial(_run_job, job))
        subparser.add_argument(
            "--output",
            dest="output_path",
            help="a new folder for the result, the report and the quarantine",
        )
        return subparser

    partitions_kwargs = {
        "type": _int_at_least(1),
        "help": "least number of partitions for the input",
    }
    input_path_kwargs = {"help": "a text file, folder or glob"}

    words = add_command("word-statistics", jobs.word_statistics)
    words.add_argument("n_partitions", **partitions_kwargs)
    words.add_argument("input_path", **input_path_kwargs)

    ranking = add_command("rating-ranking", jobs.rating_ranking)
    ranking.add_argument("n_partitions", **partitions_kwargs)
    ranking.add_argument(
        "n_products", type=_int_at_least(0), help="how many products to report"
    )
    ranking.add_argument("input_path", **input_path_kwargs)

    evaluation = add_command("clustering-evaluation", jobs.clustering_evaluation)
    evaluation.add_argument("input_path", **input_path_kwargs)
    evaluation.add_argument("k", type=_int_at_least(1), help="number of clusters")
    evaluation.add_argument(
        "t", type=_int_at_least(0), help="expected sample size per cluster"
    )

    sweep = add_command("kmeans-sweep", jobs.kmeans_sweep)
    sweep.add_argument("input_path", **input_path_kwargs)
    sweep.add_argument(
        "first_k", type=_int_at_least(1), help="first number of clusters"
    )
    sweep.add_argument(
        "n_ks", type=_int_at_least(1), help="how many consecutive k to try"
    )
    sweep.add_argument(
        "max_iterations", type=_int_at_least(0), help="k-means iterations at most"
    )
    sweep.add_argument(
        "sample_size", type=_int_at_least(0), help="expected size of the whole sample"
    )
    sweep.add_argument("n_partitions", **partitions_kwargs)
    sweep.add_argument(
        "--keep-last",
        dest="drop_last",
        action="store_false",
        help="read each line's last token as a coordinate",
    )

    for subparser in (ranking, evaluation, sweep):
        subparser.add_argument(
            "--strict", action="store_true", help="fail on any line that is refused"
        )
    for subparser in (evaluation, sweep):
        subparser.add_argument(
            "--width", type=_int_at_least(1), help="coordinates per point"
        )
        subparser.add_argument(
            "--seed", type=_int_at_least(0), default=DEFAULT_SEED, help="for all draws"
        )


def _add_query_commands(subparsers) -> None:
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        run=_list_queries
    )

    query = subparsers.add_parser("query", help="Run a named query.")
    query.set_defaults(run=_run_query)
    query.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="see 'queries'"
    )
    query.add_argument("data_dir", help="the folder that holds the tables")
    query.add_argument(
        "--output",
        dest="output_path",
        help="a new folder for all rows; else the first are shown",
    )
    query.add_argument(
        "--path",
        default=argparse.SUPPRESS,
        help="where the query stores its tables; name it again to resume or update",
    )
    query.add_argument(
        "--strict",
        action="store_true",
        default=argparse.SUPPRESS,
        help="fail on any bad record",
    )


def _docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("``", "")


def _int_at_least(minimum: int) -> Callable[[str], int]:
    def integer(text: str) -> int:
        if int(text) < minimum:
            raise argparse.ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return integer
