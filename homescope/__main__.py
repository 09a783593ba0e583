"""Run one job from the command line.

    python -m homescope JOB DATA_DIR [--output PATH] [--show N]

Without ``--output`` the first N result rows are printed; with it the whole
result is written as Parquet.
"""

from __future__ import annotations

import argparse

from homescope.plans import listing_jobs, market_jobs, model_jobs, monitoring_jobs, request_jobs, valuation_jobs
from homescope.streaming import latency, requests as request_streams

_MODULES = (listing_jobs, valuation_jobs, request_jobs, model_jobs, market_jobs, monitoring_jobs, request_streams, latency)


def jobs() -> dict:
    """Public ``(spark, data_dir)`` jobs by name."""
    found = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            required = code.co_argcount - len(fn.__defaults__ or ()) if code is not None else -1
            if required == 2 and code.co_varnames[:2] == ("spark", "data_dir"):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="homescope")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("data_dir")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"homescope-{args.job}").getOrCreate()
    result = jobs()[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
