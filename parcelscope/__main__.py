"""Run one named job from the command line.

    python -m parcelscope late_rate_by_state /data/exports min_orders=100
    python -m parcelscope build_clean_tables /data/exports --out /data/reports/summary

The job is looked up by name in the plan and streaming modules; ``name=value`` arguments become keyword
parameters (numbers and comma-separated lists are converted).  The result is shown, or written as Parquet
with ``--out``.
"""

from __future__ import annotations

import argparse
import ast
import importlib

JOB_MODULES = (
    "parcelscope.plans.delivery", "parcelscope.plans.sellers", "parcelscope.plans.geography",
    "parcelscope.plans.tables", "parcelscope.plans.quality", "parcelscope.plans.features",
    "parcelscope.plans.models", "parcelscope.plans.alerts", "parcelscope.plans.backtest", "parcelscope.plans.payments", "parcelscope.plans.exports",
    "parcelscope.plans.forecasts", "parcelscope.plans.sql", "parcelscope.streaming.orders",
    "parcelscope.streaming.scoring",
)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(importlib.import_module(module), name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def parse_value(text: str):
    if "," in text:
        return tuple(parse_value(t) for t in text.split(",") if t)
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="parcelscope", description="Run a parcelscope job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("params", nargs="*", help="name=value keyword parameters")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to show")
    args = parser.parse_args(argv)

    from parcelscope.session import build_session

    params = dict(p.split("=", 1) for p in args.params)
    spark = build_session()
    result = find_job(args.job)(spark, args.data_dir, **{k: parse_value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
