"""Run a predefined corpus query on a directory of tables."""

import argparse
import inspect
from collections.abc import Sequence

from floodmark.llm import queries
from floodmark.session import build_session
from floodmark.storage.scratch import clean_up_scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Write the query result to `--output` if given, otherwise print its first rows."""
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and function is not queries.read_table
    }
    parser = argparse.ArgumentParser(prog="floodmark.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument("--output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)

    result = queries_by_name[args.query](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
    clean_up_scratch(result.sparkSession)


if __name__ == "__main__":
    main()
