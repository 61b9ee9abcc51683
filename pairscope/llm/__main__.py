"""Run a corpus query on a data directory and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pairscope.llm.queries import QUERIES
from pairscope.runtime.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m pairscope.llm", description=__doc__
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args(argv)
    spark = create_session(f"pairscope {args.name}", args.local)
    queries_by_name[args.name](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
