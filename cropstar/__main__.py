"""Command line: run one job over a tables folder.

    python -m cropstar dashboard.top_crops /data/star
    python -m cropstar loading.load_star /data/star --output /data/out/load_result
    spark-submit --py-files cropstar.zip cropstar/__main__.py profiling.profile_columns /data/star

The job is ``cropstar.plans.<module>.<name>_job``.  Without ``--output``
the result is printed; with it the result is written as Parquet (or JSON
lines with ``--format json``) into that new folder.
"""

from __future__ import annotations

import argparse
import importlib

from cropstar.session import build_session


def resolve(job: str):
    module_name, _, name = job.partition(".")
    if not name:
        raise SystemExit("name a job as <module>.<job>, for example dashboard.top_crops")
    module = importlib.import_module(f"cropstar.plans.{module_name}")
    func = getattr(module, f"{name}_job", None)
    if func is None:
        raise SystemExit(f"no job {name!r} in cropstar.plans.{module_name}")
    return func


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cropstar", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<module>.<job>, e.g. dashboard.top_crops")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet data sets")
    parser.add_argument("--output", help="new folder to write the result into")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master, when not run by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master, app_name=f"cropstar {args.job}")
    result = resolve(args.job)(spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
