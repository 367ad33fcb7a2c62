"""Run one report job over a data folder and print its first rows, or write them as Parquet."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from tabletally.plans import jobs
from tabletally.session import build_session

OPTIONS = {
    "day": (dt.date.fromisoformat, "day to report, as 2026-08-10"),
    "today": (dt.date.fromisoformat, "day of a nightly run; it reports the day before"),
    "from_day": (dt.date.fromisoformat, "first day to rebuild"),
    "to_day": (dt.date.fromisoformat, "last day to rebuild"),
    "path": (str, "table that keeps the report; days of earlier runs stay in it"),
}


def main(argv: list[str]) -> int:
    names = sorted(n[len("run_"):] for n in dir(jobs) if n.startswith("run_"))
    if argv == ["--list"]:
        print("\n".join(names))
        return 0
    parser = argparse.ArgumentParser(prog="python -m tabletally", description=__doc__, epilog="--list names every job")
    parser.add_argument("job", choices=names, metavar="JOB")
    parser.add_argument("folder", metavar="DATA_FOLDER")
    parser.add_argument("output", nargs="?", metavar="OUTPUT", help="new folder for the result")
    for name, (kind, text) in OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", type=kind, help=text)
    args = parser.parse_args(argv)
    job = getattr(jobs, f"run_{args.job}")
    chosen = {name: getattr(args, name) for name in OPTIONS if getattr(args, name) is not None}
    unknown = chosen.keys() - inspect.signature(job).parameters.keys()
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    df = job(build_session(), args.folder, **chosen)
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
