"""The quality run as a command: ``python -m stellate.quality RAW_FOLDER [WAREHOUSE_FOLDER]``.

Prints the rules that fail and ends with status 1 if there are any.
"""

from __future__ import annotations

import sys

from .plans.jobs import run_quality_report
from .session import build_session


def main(args: list[str]) -> int:
    report, passed = run_quality_report(build_session(app_name="stellate-quality"), *args)
    report.filter("not passed").orderBy("model", "rule").show(100, truncate=False)
    return 0 if passed else 1


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
