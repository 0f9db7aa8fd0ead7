"""Command-line entry point for ``spark-submit``.

    spark-submit --py-files farebox.zip farebox/plans/cli.py silver  --raw RAW --silver SILVER [--recipe strict]
    spark-submit --py-files farebox.zip farebox/plans/cli.py train   --silver SILVER --model MODEL
    spark-submit --py-files farebox.zip farebox/plans/cli.py refresh --raw RAW --silver SILVER --model MODEL
    spark-submit --py-files farebox.zip farebox/plans/cli.py promote --raw RAW --models MODELS
    spark-submit --py-files farebox.zip farebox/plans/cli.py score   --requests REQ --model MODEL --out OUT
    spark-submit --py-files farebox.zip farebox/plans/cli.py compact --history HIST --out OUT

(or ``python -m farebox.plans.cli ...`` with a local Spark).  Each command reads its inputs
with their stored schema, replaces its outputs and prints its one-row report.  ``--tasks`` sets how
many tasks training runs in; a large cluster needs it raised, to about one per few million rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from farebox.operators.cleaning import RECIPES, SCHEDULED, to_silver
from farebox.plans import jobs, retraining
from farebox.sources.parquet import read_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="farebox")
    sub = parser.add_subparsers(dest="command", required=True)
    silver = sub.add_parser("silver", help="clean a raw drop into silver")
    silver.add_argument("--raw", required=True)
    silver.add_argument("--silver", required=True)
    silver.add_argument("--recipe", default="scheduled", choices=sorted(RECIPES))
    train = sub.add_parser("train", help="train and save the forest on silver")
    train.add_argument("--silver", required=True)
    train.add_argument("--model", required=True)
    refresh = sub.add_parser("refresh", help="rebuild silver, then retrain the forest")
    refresh.add_argument("--raw", required=True)
    refresh.add_argument("--silver", required=True)
    refresh.add_argument("--model", required=True)
    promote = sub.add_parser("promote", help="retrain on a drop and put the model in service if it is better")
    promote.add_argument("--raw", required=True)
    promote.add_argument("--models", required=True)
    for training in (train, refresh, promote):
        training.add_argument("--tasks", type=int, help="training tasks; by default their number follows the number of rows")
    score = sub.add_parser("score", help="validate and score queued requests")
    score.add_argument("--requests", required=True)
    score.add_argument("--model", required=True)
    score.add_argument("--out", required=True)
    compact = sub.add_parser("compact", help="compact the prediction history")
    compact.add_argument("--history", required=True, nargs="+")
    compact.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"farebox-{args.command}").getOrCreate()
    if args.command == "silver":
        result = jobs.silver_job(spark, args.raw, args.silver, RECIPES[args.recipe]).groupBy().count()
    elif args.command == "train":
        result = jobs.train_forest(spark.read.parquet(args.silver), args.model, partitions=args.tasks)
    elif args.command == "refresh":
        result = jobs.refresh(spark, args.raw, args.silver, args.model, partitions=args.tasks)
    elif args.command == "promote":
        result = retraining.promote_if_better(to_silver(read_table(spark, args.raw), SCHEDULED), args.models, args.tasks)
    elif args.command == "score":
        result = jobs.score_request_table(spark, args.requests, args.model, f"{args.out}/scored",
                                          f"{args.out}/quarantine").groupBy().count()
    else:
        result = jobs.compact_history(spark, args.history, args.out).groupBy().count()
    result.show(truncate=False)


if __name__ == "__main__":
    main()
