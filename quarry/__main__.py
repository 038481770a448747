"""Run one job from the command line and show or store its result.

    python -m quarry plans.words.top_words /data/tables
    python -m quarry streaming.flows.window_avg_octets /data/tables --rows 50
    python -m quarry plans.wiki.link_hosts /data/tables --out /data/out/link_hosts
    python -m quarry plans.words.top_words /data/tables --param k=10 --param tokenizer=space

The job is named by its module path under ``quarry`` and called with the
session, the data folder and any ``--param name=value`` keyword arguments
(integers and decimals are converted).  ``--out`` writes the result as
Parquet instead of printing it.
"""

from __future__ import annotations

import argparse
import importlib

from quarry.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="module path of the job, e.g. plans.words.top_words")
    parser.add_argument("data_dir", help="folder holding the <table>.parquet tables")
    parser.add_argument("--rows", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing")
    parser.add_argument("--master", help="Spark master (default: decided by spark-submit)")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="keyword argument for the job; may be repeated")
    args = parser.parse_args(argv)
    params = dict(_param(p, parser) for p in args.param)

    module_name, _, func_name = args.job.rpartition(".")
    if not module_name.startswith(("plans.", "streaming.")):
        parser.error("job must live in quarry.plans or quarry.streaming")
    job = getattr(importlib.import_module(f"quarry.{module_name}"), func_name)
    spark = build_session(args.master)
    result = job(spark, args.data_dir, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


def _param(text: str, parser: argparse.ArgumentParser) -> tuple[str, object]:
    name, sep, value = text.partition("=")
    if not sep or not name:
        parser.error(f"--param needs NAME=VALUE, got {text!r}")
    for convert in (int, float):
        try:
            return name, convert(value)
        except ValueError:
            pass
    return name, value


if __name__ == "__main__":
    main()
