"""Command line: run the whole refresh, or one job and print or write its result.

    python -m plenary refresh --landed /data/landed --out /data/lake
    python -m plenary job caucus_diversity --landed /data/landed [--write /data/out] [--rows 20]
    python -m plenary explain caucus_cohesion --landed /data/landed
    python -m plenary list
"""

from __future__ import annotations

import argparse
import inspect

from plenary import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "landed_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="plenary")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    refresh = sub.add_parser("refresh", help="rebuild silver and gold from landed bronze")
    refresh.add_argument("--landed", required=True, help="folder with <entity>.parquet landed tables")
    refresh.add_argument("--out", required=True, help="folder for the silver and gold layers")
    one = sub.add_parser("job", help="run one job")
    one.add_argument("name", choices=job_names())
    one.add_argument("--landed", required=True)
    one.add_argument("--write", help="write the result here as Parquet instead of printing it")
    one.add_argument("--rows", type=int, default=20, help="rows to print")
    plan = sub.add_parser("explain", help="print a job's physical plan")
    plan.add_argument("name", choices=job_names())
    plan.add_argument("--landed", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return

    from plenary.session import build_session

    spark = build_session(master=args.master)
    if args.command == "refresh":
        from plenary.plans.refresh import run_refresh
        from plenary.sources.landed import read_landed

        report = run_refresh(spark, lambda name: read_landed(spark, args.landed, name), args.out)
        report.show(100, truncate=False)
    elif args.command == "explain":
        getattr(jobs, args.name)(spark, args.landed).explain("formatted")
    else:
        df = getattr(jobs, args.name)(spark, args.landed)
        if args.write:
            df.write.mode("overwrite").parquet(args.write)
        else:
            df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
