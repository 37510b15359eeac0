"""Compute one of the corpus reports from a folder of tables, and write it as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from aerowake.llm import queries
from aerowake.session import build_session

REPORTS = {
    name: report
    for name, report in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(report).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="aerowake.llm", description=__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    args = parser.parse_args(argv)
    report = REPORTS[args.report](build_session(args.master), args.tables)
    report.write.parquet(args.output)


if __name__ == "__main__":
    main()
