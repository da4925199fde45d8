"""Command line: run one job over a folder of input tables and write its result.

    spark-submit --py-files ratewise.zip -m ratewise run received_box_by_gender \\
        /data/ratings /data/out/received_box --format parquet
    python -m ratewise list

Jobs are the functions of ``ratewise.plans`` that take (spark, folder).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ratewise.plans import dating, estimates, feed, graph, live, members, models, movies, timeline

MODULES = (dating, feed, live, graph, movies, estimates, members, models, timeline)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "folder"] and sig.return_annotation in ("DataFrame",):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ratewise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding <table>.parquet inputs")
    run.add_argument("output", help="where to write the result")
    run.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job}; see `python -m ratewise list`")
    from ratewise.session import build_session
    spark = build_session(app_name=f"ratewise-{args.job}")
    available[args.job](spark, args.folder).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
