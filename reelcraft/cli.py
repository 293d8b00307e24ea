"""Command line for the catalog jobs.

    python -m reelcraft clean   --input raw.csv --output cleaned/ [--format parquet|csv]
    python -m reelcraft analyze --input cleaned/ [--format parquet|csv] [--director-limit 20]
    python -m reelcraft inspect --input raw.csv [--format csv|parquet]
    python -m reelcraft wordcount --input listings/ [--format parquet|csv] [--column summary]

Paths containing ``://`` are used as they are; other paths are local files.
"""

from __future__ import annotations

import argparse
import sys

from reelcraft.operators.catalog import word_count
from reelcraft.plans.catalog import load_movies, run_analysis, run_cleaning, run_inspection
from reelcraft.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelcraft", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)

    clean = sub.add_parser("clean", help="cast, profile, drop, fill and write listings")
    clean.add_argument("--input", required=True)
    clean.add_argument("--input-format", choices=("csv", "parquet"), default="csv")
    clean.add_argument("--output", required=True)
    clean.add_argument("--format", choices=("parquet", "csv"), default="parquet")

    analyze = sub.add_parser("analyze", help="run and time the five analytical queries")
    analyze.add_argument("--input", required=True)
    analyze.add_argument("--format", choices=("csv", "parquet"), default="parquet")
    analyze.add_argument("--director-limit", type=int, default=20)
    analyze.add_argument("--partitions", type=int, default=None,
                         help="repartition a single multi-line CSV after reading")

    inspect = sub.add_parser("inspect", help="columns, first rows and null counts")
    inspect.add_argument("--input", required=True)
    inspect.add_argument("--format", choices=("csv", "parquet"), default="csv")

    words = sub.add_parser("wordcount", help="word frequencies of a text column")
    words.add_argument("--input", required=True)
    words.add_argument("--format", choices=("csv", "parquet"), default="parquet")
    words.add_argument("--column", default="summary")
    words.add_argument("--show", type=int, default=20)
    return parser


def main(argv: list[str] | None = None, spark=None) -> int:
    """Run one command. A session passed in is used and left running;
    otherwise one is built for the command and stopped at the end."""
    args = _parser().parse_args(argv)
    own = spark is None
    spark = spark or build_session(f"reelcraft-{args.command}")
    try:
        if args.command == "clean":
            raw = load_movies(spark, args.input, args.input_format)
            run_cleaning(raw, args.output, args.format, echo=True)
        elif args.command == "analyze":
            raw = load_movies(spark, args.input, args.format, args.partitions)
            run_analysis(raw, args.director_limit, show=20, echo=True)
        elif args.command == "inspect":
            raw = load_movies(spark, args.input, args.format)
            run_inspection(raw, echo=True).null_counts.show(len(raw.columns), truncate=False)
        elif args.command == "wordcount":
            df = load_movies(spark, args.input, args.format)
            word_count(df, args.column).show(args.show, truncate=False)
    finally:
        if own:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
