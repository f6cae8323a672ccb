"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each definition lives in a `sql` folder next to its query's code. They favour clarity over speed,
and the tests validate the Spark jobs against them. A definition can use these placeholders:

- `${name}` inlines another definition, and `${name 2021-07-25}` does so for a given run day;
- `${run_day}` and `${run_key}` insert the run day as a date and as a yyyymmdd integer.

The daily report and its components are defined for any run day, all others for the pinned one.
"""

from __future__ import annotations

import re
from datetime import date
from functools import cache
from pathlib import Path

from daybook.report_calendar import PINNED_RUN_DAY

_PLACEHOLDER = re.compile(r"\$\{(?P<name>\w+)(?: (?P<day>[\d-]+))?\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _find_sql_files()


def render_sql_definition(name: str, run_day: date = PINNED_RUN_DAY) -> str:
    """Render a self-contained SQL statement over views named after the source tables."""
    variables = {"run_day": f"DATE '{run_day}'", "run_key": f"{run_day:%Y%m%d}"}

    def substitute(placeholder: re.Match[str]) -> str:
        ref_name = placeholder["name"]
        day = placeholder["day"]
        if ref_name in variables:
            return variables[ref_name]
        return f"(\n{render_sql_definition(ref_name, date.fromisoformat(day) if day else run_day)})"

    return _PLACEHOLDER.sub(
        substitute, _find_sql_files()[name].read_text(encoding="utf-8")
    )
