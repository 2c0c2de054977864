"""Run one job from the command line: ``python -m tideway JOB DATA_DIR [options]``."""

from collections.abc import Sequence

from tideway.command_line import run_jobs
from tideway.jobs import discover_jobs


def main(argv: Sequence[str] | None = None) -> None:
    run_jobs(
        "tideway",
        "Tide, current and coastal weather jobs on Spark.",
        discover_jobs(),
        argv,
    )


if __name__ == "__main__":
    main()
