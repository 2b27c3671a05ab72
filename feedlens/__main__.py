"""Run a named query over a folder of tables.

    python -m feedlens QUERY FOLDER [--out PATH] [--master local[8]] [--show N]

Without ``--out`` the first rows are printed; with it the result is written as Parquet.
``python -m feedlens --list`` prints the available queries.
"""

from __future__ import annotations

import argparse
import inspect

from feedlens.plans import queries
from feedlens.session import build_session


def available() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == queries.__name__ and not name.startswith("_") and params == ["spark", "base"]:
            names.append(name)
    return sorted(names)


def main() -> None:
    parser = argparse.ArgumentParser(prog="feedlens", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    if args.list or not args.query:
        print("\n".join(available()))
        return
    if args.query not in available():
        parser.error(f"unknown query {args.query!r}; see --list")
    spark = build_session(args.master)
    df = getattr(queries, args.query)(spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
