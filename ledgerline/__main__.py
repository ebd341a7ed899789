"""Command line: run one job over a feed folder.

    python -m ledgerline <job> <base_dir> [--show N] [--out FOLDER] [--master URL]

``<job>`` is a function name from ``ledgerline.plans`` or
``ledgerline.streaming.feeds`` taking (spark, base_dir); ``--out`` writes the
result as Parquet into a new folder, otherwise the first N rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from .session import build_session

_MODULES = ["reports", "warehouse", "quality", "commerce", "programs", "program_analytics", "sketches",
            "graphs", "learning", "generate", "loading", "interchange"]


def find_job(name: str):
    for module in [f"ledgerline.plans.{m}" for m in _MODULES] + ["ledgerline.streaming.feeds"]:
        job = getattr(importlib.import_module(module), name, None)
        if callable(job):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("base_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = find_job(args.job)(spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
