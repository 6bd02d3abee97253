"""Reference implementations of the jobs in plain DuckDB SQL.

Each job's ``<name>.sql`` is stored next to its code. The queries are written for clarity rather than scale, and
the tests compare each job with its query. A ``-- uses: a, b`` line declares dependencies on other SQL files.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_sql(name: str) -> bool:
    """Return whether the job has a reference query. Fitted models and estimates have none."""
    return name in _load_statements()


def get_sql(name: str) -> str:
    """Build a self-contained query, with its dependencies as CTEs, over views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in dict.fromkeys(_parts(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _parts(name: str) -> list[str]:
    dependencies = [
        dependency
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dependency in line.split(", ")
    ]
    return [
        *(cte_name for dependency in dependencies for cte_name in _parts(dependency)),
        name,
    ]
