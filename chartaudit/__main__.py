"""Run one job and write its result: ``python -m chartaudit JOB DATA_DIR OUT``."""

from __future__ import annotations

import argparse

from chartaudit import jobs
from chartaudit.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", help="job name, e.g. coding_audit")
    parser.add_argument("data_dir", help="folder holding the clinical tables")
    parser.add_argument("out", help="output folder (Parquet)")
    args = parser.parse_args()
    fn = getattr(jobs, args.job, None)
    if fn is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job}")
    spark = build_session(app_name=f"chartaudit-{args.job}")
    fn(spark, args.data_dir).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
