"""Command line for the warehouse pipelines.

    python -m studyhall member-day   --data RAW --warehouse WH --day 20240313
    python -m studyhall quiz-load    --data RAW --warehouse WH
    python -m studyhall quiz-build   --warehouse WH --day 20240311
    python -m studyhall quiz-reports --warehouse WH --day 20240311
    python -m studyhall dedupe       --data RAW --warehouse WH
    python -m studyhall compact      --warehouse WH --day 20240311 --files 4
    python -m studyhall stream-answers --landing DIR --out WH --checkpoint CKPT [--continuous]

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are whatever ``spark-submit`` or the environment provides.  Each
command prints its small run summary.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from studyhall.plans import pipelines
from studyhall.streaming import answers as streams


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="studyhall", description="Run a warehouse pipeline.")
    sub = p.add_subparsers(dest="command", required=True)

    def add(name: str, *, data: bool = False, day: bool = False, help_text: str = "") -> argparse.ArgumentParser:
        cmd = sub.add_parser(name, help=help_text)
        if data:
            cmd.add_argument("--data", required=True, help="folder of raw input tables")
        cmd.add_argument("--warehouse", required=name != "stream-answers", help="warehouse root folder")
        if name in ("member-day", "quiz-load"):
            cmd.add_argument("--batch", default=pipelines.FIRST_BATCH, help="name of the batch; loading it again replaces it")
        if day:
            cmd.add_argument("--day", required=True, help="run day, yyyyMMdd")
        return cmd

    add("member-day", data=True, day=True, help_text="load member logs, build profiles and a history snapshot")
    add("quiz-load", data=True, help_text="load the quiz dimension logs and the answers")
    add("quiz-build", day=True, help_text="build the day's dimensions and answer detail")
    add("quiz-reports", day=True, help_text="compute the day's paper and question reports")
    add("dedupe", data=True, help_text="write one row per distinct answer row with its copy count")
    compact = add("compact", day=True, help_text="rewrite one day of answers into few files per site")
    compact.add_argument("--files", type=int, default=4, help="files per day and site")
    stream = sub.add_parser("stream-answers", help="load answer files from a landing folder as a stream")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"studyhall-{args.command}").getOrCreate()
    if args.command == "member-day":
        result = pipelines.member_daily_run(spark, args.data, args.warehouse, args.day, args.batch)
        result.groupBy("dn").count().show()
    elif args.command == "quiz-load":
        pipelines.quiz_load_run(spark, args.data, args.warehouse, args.batch).show(200, truncate=False)
    elif args.command == "quiz-build":
        pipelines.quiz_warehouse_run(spark, args.warehouse, args.day).show(200, truncate=False)
    elif args.command == "quiz-reports":
        pipelines.quiz_report_run(spark, args.warehouse, args.day).show(200, truncate=False)
    elif args.command == "dedupe":
        pipelines.write_deduplicated_answers(spark, args.data, args.warehouse).show(200, truncate=False)
    elif args.command == "compact":
        pipelines.compact_answer_day(spark, args.warehouse, args.day, args.files).groupBy("dn").count().show()
    elif args.command == "stream-answers":
        query = streams.start_answer_load(
            streams.answer_stream(spark, args.landing), args.out, args.checkpoint, available_now=not args.continuous
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
