"""Command line: run one named job over a data folder.

    python -m marquee list
    python -m marquee run purchase_report /data/service
    python -m marquee run word_count /data/service --out /out/word_count

Without ``--out`` the first rows are shown; with it the result is written as parquet (jobs
with their own writer, such as the word count's text lines, have ``write_*`` functions in
``marquee.plans``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from marquee.plans import current, pages, recommender, shop, text, viewing
from marquee.session import build_session

MODULES = (shop, viewing, text, recommender, pages, current)


def jobs() -> dict:
    """Every public ``(spark, data_dir)`` job of the plans modules, by name."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith(("_", "write_")):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m marquee", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result here as parquet")
    run.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = build_session(args.master)
    df = registry[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
