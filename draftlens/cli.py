"""Command-line entry points: ``python -m draftlens.cli JOB --input DIR --output PATH``.

``--input`` holds the tables as ``<table>.parquet`` (the roster may instead be a headed
``roster.csv`` in the same folder). Results go to ``--output`` as Parquet (or CSV with
``--format csv``) and never over an input. Jobs with extra outputs:

* ``dump_comments`` also writes one UTF-8 text file per page under ``OUTPUT_text``;
* ``roster_validation`` writes ``OUTPUT_clean`` and ``OUTPUT_quarantine`` beside the reasons;
* any job saves its result as a numbered version with ``--snapshots DIR``; ``merge_draft_into_roster``
  always does, by default under ``OUTPUT_versions``;
* enrichment jobs, ``score_success`` and ``refresh_roster`` save finished players under
  ``OUTPUT_progress`` (or ``--set work_dir=DIR``); the same command resumes an interrupted run;
* the stream jobs keep their checkpoint and state under ``--state DIR``, so a later run
  with the same folder resumes where the previous one stopped.

``--set NAME=VALUE`` gives a job's own parameter, such as ``--set first_year=2015``.
"""

from __future__ import annotations

import argparse
import inspect
import os

from pyspark.sql import SparkSession

from draftlens.operators import player_pages as PP
from draftlens.operators import roster as R
from draftlens.plans import jobs
from draftlens.sources import versions as V
from draftlens.sources.tables import read_roster, table_path, write_csv
from draftlens.streaming import incremental as INC

JOBS = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)


def _inside(child: str, parent: str) -> bool:
    child, parent = os.path.abspath(child), os.path.abspath(parent)
    return child == parent or child.startswith(parent.rstrip(os.sep) + os.sep)


def job_parameters(job, settings: list[str]) -> dict:
    """``NAME=VALUE`` texts as keyword arguments of ``job``, in the types of its defaults."""
    known = {n: p.default for n, p in inspect.signature(job).parameters.items() if p.default is not p.empty}
    given = dict(s.split("=", 1) for s in settings)
    unknown = given.keys() - known.keys()
    if unknown:
        raise SystemExit(f"{job.__name__} has no parameter {', '.join(sorted(unknown))}; it has: {', '.join(known) or 'none'}")
    return {n: type(known[n])(v) for n, v in given.items()}


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="draftlens", description=__doc__)
    ap.add_argument("job", choices=JOBS)
    ap.add_argument("--input", required=True, help="folder of <table>.parquet inputs")
    ap.add_argument("--output", required=True, help="where the result is written")
    ap.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    ap.add_argument("--snapshots", help="save the result as a new numbered version here too")
    ap.add_argument("--state", help="stream jobs: folder for the checkpoint and state versions")
    ap.add_argument("--missing-text", help="with --format csv, write missing text values as this (e.g. N/A)")
    ap.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    args = ap.parse_args(argv)
    params = job_parameters(getattr(jobs, args.job), args.set)
    if "work_dir" in inspect.signature(getattr(jobs, args.job)).parameters:
        params.setdefault("work_dir", args.output.rstrip("/") + "_progress")
    if _inside(args.output, args.input):
        raise SystemExit("the output must not be inside an input")

    spark = SparkSession.builder.appName(f"draftlens-{args.job}").getOrCreate()
    if args.state and args.job == "incremental_draft_table":
        df = INC.incremental_draft_table(
            spark, table_path(args.input, "draft_pages"),
            os.path.join(args.state, "state"), os.path.join(args.state, "checkpoint"))
    elif args.state and args.job == "incremental_enrichment":
        df = INC.incremental_enrichment(
            spark, read_roster(spark, args.input), table_path(args.input, "player_pages"),
            os.path.join(args.state, "state"), os.path.join(args.state, "checkpoint"))
    else:
        df = getattr(jobs, args.job)(spark, args.input, **params)
    snapshots = args.snapshots or (args.output + "_versions" if args.job == "merge_draft_into_roster" else None)
    if snapshots:  # computed once: the output is copied from the saved version
        df = spark.read.parquet(V.version_path(snapshots, V.write_next_version(spark, df, snapshots)))
    if args.format == "csv":
        write_csv(df, args.output, args.missing_text)
    else:
        df.write.mode("errorifexists").parquet(args.output)
        df = spark.read.parquet(args.output)
    if args.job == "dump_comments":
        PP.write_comment_dumps(df, os.path.join(args.output + "_text"))
    if args.job == "roster_validation":
        clean, quarantine = R.split_validated(read_roster(spark, args.input))
        clean.write.mode("errorifexists").parquet(args.output + "_clean")
        quarantine.write.mode("errorifexists").parquet(args.output + "_quarantine")
    spark.stop()


if __name__ == "__main__":
    main()
