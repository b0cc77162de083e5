"""Run one job from the command line.

    python -m lineflow JOB DATA_DIR [--output PATH] [--result PATH] [--option KEY=VALUE ...]

The session comes from the environment (``spark-submit`` settings or
``PYSPARK_SUBMIT_ARGS``); a driver script may also call :func:`main` with
its own session.

The result table is written as Parquet to ``--result`` when given, else a
row count is printed.  Options are passed to the job as keyword arguments
(numbers are converted; ``none`` means None).
"""

from __future__ import annotations

import argparse
import sys
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from lineflow.plans import counter_jobs, list_jobs, login_jobs, order_jobs, pair_jobs, stream_jobs, text_jobs
from lineflow.session import build_session

_MODULES = (text_jobs, pair_jobs, login_jobs, counter_jobs, list_jobs, order_jobs, stream_jobs)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public job function of the plans modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                params = getattr(fn, "__code__", None)
                returns = getattr(fn, "__annotations__", {}).get("return")
                if (params and params.co_varnames[:2] == ("spark", "data_dir")
                        and returns in ("DataFrame", DataFrame)):
                    found[name] = fn
    return found


def _value(text: str):
    if text.lower() == "none":
        return None
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="lineflow", description="Run one lineflow job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir", help="folder of landed tables (use 'none' with file inputs)")
    parser.add_argument("--output", help="output folder for jobs that write files")
    parser.add_argument("--result", help="write the result table here as Parquet")
    parser.add_argument("--option", action="append", default=[], help="KEY=VALUE passed to the job")
    args = parser.parse_args(argv)
    kwargs = dict(item.split("=", 1) for item in args.option)
    kwargs = {k: _value(v) for k, v in kwargs.items()}
    if args.output:
        kwargs["output"] = args.output
    spark = spark or build_session(f"lineflow-{args.job}")
    result = registry[args.job](spark, _value(args.data_dir), **kwargs)
    if args.result:
        result.write.mode("errorifexists").parquet(args.result)
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
