"""Reference implementations of each query in plain DuckDB SQL.

The statements live in ``sql/`` directories next to the code they describe. They use straightforward joins
and rankings, are not optimized for scale, and provide the expected results for testing the Spark jobs.
In a statement, ``$name`` is a placeholder for another statement or one of the run's dates.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

from shelfwatch.config import DEFAULT_RUN, Run

_RUN_DATES = ("run_date", "first_day", "last_day", "last_old_date")


def list_sql_files() -> dict[str, Path]:
    """Return the SQL file paths, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def render_sql(name: str, run: Run = DEFAULT_RUN) -> str:
    """Render a self-contained query, with its dependencies as CTEs, over views named after the source tables."""
    sql_files, ctes = list_sql_files(), {}

    def resolve(identifier: str) -> str:
        if identifier in _RUN_DATES:
            return f"DATE '{getattr(run, identifier)}'"
        if identifier not in ctes:
            template = Template(sql_files[identifier].read_text(encoding="utf-8"))
            ctes[identifier] = template.substitute(
                {
                    placeholder: resolve(placeholder)
                    for placeholder in template.get_identifiers()
                }
            )
        return identifier

    resolve(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
