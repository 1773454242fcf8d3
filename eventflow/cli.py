"""Command line for the pipeline stages, for spark-submit or a scheduler.

    python -m eventflow ingest   --log PATH | --kafka-servers HOSTS --topic T  --bronze PATH --checkpoint PATH [--once]
    python -m eventflow refine   --bronze PATH --silver PATH --quarantine PATH --work PATH [--mode batch|streaming]
    python -m eventflow validate --silver PATH [--sample-fraction F] [--report-only]
    python -m eventflow gold     --silver PATH --sales PATH --funnel PATH [--gated]
    python -m eventflow flow     --log PATH --root PATH [--report-only] [--since DATE]

``validate`` exits with status 1 when a check fails (unless ``--report-only``),
so a scheduler does not start the Gold refresh; ``gold --gated`` runs the same
checks in process and leaves Gold untouched on failure. The session comes from
``SparkSession.builder.getOrCreate()``, so master, memory and
``spark.checkpoint.dir`` are whatever spark-submit configured.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from eventflow.operators.expectations import QualityGateFailed, sample_rows, validation_report
from eventflow.plans.flow import FlowLayout, run_flow
from eventflow.plans.gold import gated_refresh, refresh_gold
from eventflow.operators.rules import DEFAULT_RULES, strict_rules
from eventflow.plans.refine import loaded_since, refine_batch
from eventflow.sources.messages import MessageLog
from eventflow.streaming.control import await_all
from eventflow.streaming.ingest import start_bronze_ingest
from eventflow.sources.lake import bronze_table, funnel_table, quarantine_table, sales_table, silver_table
from eventflow.streaming.refine import MERGE_TRIGGER_SECONDS, StreamRefine


def _log(args) -> MessageLog:
    if args.kafka_servers:
        limit = {"maxOffsetsPerTrigger": str(args.max_per_trigger)} if getattr(args, "max_per_trigger", None) else {}
        return MessageLog.kafka(args.kafka_servers, args.topic, **limit)
    return MessageLog(path=args.log, format=args.log_format)


def _ingest(spark, args) -> int:
    files_per_trigger = None if args.kafka_servers else args.max_per_trigger
    query = start_bronze_ingest(
        spark,
        _log(args),
        args.bronze,
        args.checkpoint,
        trigger_seconds=args.trigger_seconds,
        available_now=args.once,
        max_files_per_trigger=files_per_trigger,
    )
    await_all([query])
    return 0


def _refine(spark, args) -> int:
    silver, quarantine = silver_table(args.silver), quarantine_table(args.quarantine)
    rules = strict_rules() if args.strict else DEFAULT_RULES
    if args.mode == "batch":
        bronze = loaded_since(bronze_table(args.bronze).read(spark), args.since)
        result = refine_batch(spark, bronze, silver, quarantine, rules=rules)
        print(json.dumps(result.as_dict()))
        return 0
    refine = StreamRefine(
        args.bronze, silver, quarantine, args.work, rules, args.watermark_minutes, args.max_files_per_trigger
    )
    if args.once:
        refine.run_available(spark)
    else:
        await_all(refine.start(spark, args.trigger_seconds, args.merge_seconds).all())
    return 0


def _validate(spark, args) -> int:
    if not 0 < args.sample_fraction <= 1:
        print("--sample-fraction must be in (0, 1]", file=sys.stderr)
        return 2
    silver = sample_rows(silver_table(args.silver).read(spark), args.sample_fraction)
    rows = validation_report(silver).collect()
    for row in rows:
        print(json.dumps(row.asDict()))
    failed = [f"{r['expectation']}:{r['column']}" for r in rows if not r["success"]]
    if failed and not args.report_only:
        print(str(QualityGateFailed(failed)), file=sys.stderr)
        return 1
    return 0


def _gold(spark, args) -> int:
    silver = silver_table(args.silver).read(spark)
    sales, funnel = sales_table(args.sales), funnel_table(args.funnel)
    if args.gated:
        outcome = gated_refresh(spark, silver, sales, funnel)
        print(json.dumps(outcome.__dict__))
        return 0 if outcome.gate_passed else 1
    counts = refresh_gold(silver, sales, funnel)
    print(json.dumps(counts.__dict__))
    return 0


def _flow(spark, args) -> int:
    try:
        result = run_flow(
            spark, _log(args), FlowLayout(args.root), fail_on_gate=not args.report_only, since=args.since
        )
    except QualityGateFailed as failure:
        print(str(failure), file=sys.stderr)
        return 1
    print(json.dumps({"ingested": result.ingested, **result.refine.as_dict(), "gate_passed": result.gate.passed}))
    return 0


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="eventflow")
    sub = p.add_subparsers(dest="command", required=True)

    def log_args(s):
        s.add_argument("--log", help="folder of message-log files")
        s.add_argument("--log-format", default="parquet")
        s.add_argument("--kafka-servers")
        s.add_argument("--topic")

    s = sub.add_parser("ingest")
    log_args(s)
    s.add_argument("--bronze", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--trigger-seconds", type=int, default=10)
    s.add_argument("--once", action="store_true", help="drain what is available, then stop")
    s.add_argument("--max-per-trigger", type=int, help="rate limit: offsets (Kafka) or files per micro-batch")
    s.set_defaults(run=_ingest)

    s = sub.add_parser("refine")
    s.add_argument("--bronze", required=True)
    s.add_argument("--silver", required=True)
    s.add_argument("--quarantine", required=True)
    s.add_argument("--work", required=True, help="folder for the streaming checkpoints and pending rows")
    s.add_argument("--mode", choices=["batch", "streaming"], default="batch")
    s.add_argument("--since", type=dt.date.fromisoformat, help="batch mode: refine Bronze loaded on or after this date")
    s.add_argument("--strict", action="store_true", help="also reject missing required fields, bad payloads and clocks")
    s.add_argument("--watermark-minutes", type=int, default=60)
    s.add_argument("--trigger-seconds", type=int, default=15)
    s.add_argument("--merge-seconds", type=int, default=MERGE_TRIGGER_SECONDS, help="streaming mode: time between merges into Silver")
    s.add_argument("--once", action="store_true")
    s.add_argument("--max-files-per-trigger", type=int, help="streaming mode: Bronze files per micro-batch")
    s.set_defaults(run=_refine)

    s = sub.add_parser("validate")
    s.add_argument("--silver", required=True)
    s.add_argument("--sample-fraction", type=float, default=1.0)
    s.add_argument("--report-only", action="store_true")
    s.set_defaults(run=_validate)

    s = sub.add_parser("gold")
    s.add_argument("--silver", required=True)
    s.add_argument("--sales", required=True)
    s.add_argument("--funnel", required=True)
    s.add_argument("--gated", action="store_true")
    s.set_defaults(run=_gold)

    s = sub.add_parser("flow")
    log_args(s)
    s.add_argument("--root", required=True)
    s.add_argument("--report-only", action="store_true")
    s.add_argument("--since", type=dt.date.fromisoformat, help="refine Bronze loaded on or after this date")
    s.set_defaults(run=_flow)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"eventflow-{args.command}").getOrCreate()
    return args.run(spark, args)
