"""Command line: run the batch pipelines over a folder of landed logs.

    python -m ledgerlight run-all --log-dir /data/landed --out-dir /data/out
    python -m ledgerlight job instant_payment_metrics --log-dir /data/landed --out /data/metrics

Use ``spark-submit`` with the same arguments on a cluster; settings such as
``spark.checkpoint.dir`` come from the submit configuration.
"""

from __future__ import annotations

import argparse
from dataclasses import replace

from ledgerlight.plans import cards, customers, payments, reports, retries, run_all
from ledgerlight.plans.tables import write_table
from ledgerlight.session import build_session

JOB_MODULES = (payments, customers, cards, retries, reports)


def _job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith(("_", "run_")):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlight")
    sub = parser.add_subparsers(dest="command", required=True)
    everything = sub.add_parser("run-all", help="run the four batch pipelines and write seven outputs")
    everything.add_argument("--log-dir", required=True)
    everything.add_argument("--out-dir")
    everything.add_argument("--retry-interval-seconds", type=int)
    one = sub.add_parser("job", help="run one job and write its table")
    one.add_argument("name")
    one.add_argument("--log-dir", required=True)
    one.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "run-all":
        config = run_all.RunConfig.from_conf(spark, args.log_dir)
        if args.out_dir:
            config = replace(config, out_dir=args.out_dir)
        if args.retry_interval_seconds:
            config = replace(config, retry_interval_seconds=args.retry_interval_seconds)
        run_all.run_all(spark, config).show(truncate=False)
    else:
        write_table(_job(args.name)(spark, args.log_dir), args.out)


if __name__ == "__main__":
    main()
