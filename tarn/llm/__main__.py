"""Apply one operator to a corpus folder and write its result as Parquet."""

import argparse
import inspect

from tarn.llm import queries
from tarn.session import build_session


def main() -> None:
    """Run the query specified on the command line."""
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(prog="tarn.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args()
    queries_by_name[args.query](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
