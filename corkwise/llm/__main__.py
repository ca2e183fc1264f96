"""Run one corpus job from the command line: `python -m corkwise.llm --help`."""

import inspect
from argparse import ArgumentParser

from corkwise.llm import queries
from corkwise.session import build_session
from corkwise.sources.versioned import VersionedTable


def main() -> None:
    parser = ArgumentParser(
        prog="corkwise.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__ and not name.startswith("_"):
            command = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
            command.add_argument("data_dir", help="folder with the input tables")
            command.add_argument("output", help="folder for the result")
            command.set_defaults(job=job)
    options = parser.parse_args()
    spark = build_session()
    VersionedTable(spark, options.output).replace(options.job(spark, options.data_dir))


if __name__ == "__main__":
    main()
