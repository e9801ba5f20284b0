"""The whole warehouse as a command: ``python -m stellate.warehouse RAW_FOLDER WAREHOUSE_FOLDER``.

Brings the stored warehouse up to date, prints its relations and ends with status 1 if any declared rule fails.
"""

from __future__ import annotations

import sys

from .plans.warehouse import run_warehouse
from .session import build_session


def main(args: list[str]) -> int:
    relations = run_warehouse(build_session(app_name="stellate-warehouse"), *args)
    relations.show(100, truncate=False)
    return 1 if relations.filter("failed_rules > 0").count() else 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
