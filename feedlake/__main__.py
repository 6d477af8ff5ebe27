"""Command line: run one job over a folder of tables.

    python -m feedlake list
    python -m feedlake run top_words --root /data/tables --output /data/out/top_words
    python -m feedlake run payload_kind_census --root /data/tables --show 20
    python -m feedlake count-words --input /data/books --output /data/out/counts [--ascii]

With ``spark-submit``, pass this file as the application.
"""

from __future__ import annotations

import argparse
import sys

from feedlake.plans import archive, posts, sessions, streams, text, topic

JOBS = {
    name: fn
    for module in (text, posts, sessions, topic, streams, archive)
    for name, fn in vars(module).items()
    if callable(fn) and getattr(fn, "__module__", "") == module.__name__
    and not name.startswith("_") and fn.__code__.co_varnames[:2] == ("spark", "root")
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over a folder of tables")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--root", required=True, help="folder holding NAME.parquet tables")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print without --output")
    words = sub.add_parser("count-words", help="word count of a folder of text files")
    words.add_argument("--input", required=True)
    words.add_argument("--output", required=True)
    words.add_argument("--ascii", action="store_true", help="ASCII letters and apostrophes")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0

    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"feedlake {args.command}").getOrCreate()
    if args.command == "count-words":
        job = text.count_ascii_words_in_files if args.ascii else text.count_words_in_files
        job(spark, args.input, args.output)
        return 0
    result = JOBS[args.job](spark, args.root)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
