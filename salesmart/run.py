"""Run one job from the command line and write its result as Parquet.

    spark-submit salesmart/run.py monthly_growth /data/exports /data/reports/growth --end 2025-12-31
    spark-submit salesmart/run.py measure_evaluation /data/exports /data/reports/agents --options '{
        "measures": ["revenue", "target_attainment", "agent_rank"],
        "levels": {"agent": ["zone", "agent_name"], "zone": ["zone"]},
        "filters": {"year_month": {"low": "2024-01", "high": "2024-06"}, "category": "Insumos"},
        "roles": ["Norte"]}'

The output folder must not exist yet, so an earlier report is never lost.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from salesmart import jobs
from salesmart.session import build_session


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a sales job and write its result as Parquet.")
    parser.add_argument("job", help="name of a job in salesmart.jobs")
    parser.add_argument("exports", help="folder of the raw exports")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--start", help="first day of the calendar, as 2023-01-01")
    parser.add_argument("--end", help="last day of the calendar")
    parser.add_argument("--options", type=json.loads, default={}, help="the job's own options as a JSON object")
    given = parser.parse_args(arguments)
    job = getattr(jobs, given.job, None)
    if getattr(job, "__module__", None) != jobs.__name__ or job is jobs.on_exports:
        parser.error(f"there is no job {given.job!r}")
    days = {name: day for name, day in (("start", given.start), ("end", given.end)) if day}
    job(build_session(given.job), given.exports, **days, **given.options).write.parquet(given.output)


if __name__ == "__main__":
    main()
