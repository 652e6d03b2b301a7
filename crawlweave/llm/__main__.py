"""Run one of the built-in queries: ``python -m crawlweave.llm NAME --data DIR --output DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from crawlweave.llm import queries
from crawlweave.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(prog="crawlweave.llm", description=queries.__doc__)
    parser.add_argument("name", choices=sorted(queries_by_name))
    parser.add_argument("--data", required=True, help="corpus folder")
    parser.add_argument(
        "--output", help="new folder for the result (default: show its first rows)"
    )
    args = parser.parse_args(argv)
    result = queries_by_name[args.name](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
