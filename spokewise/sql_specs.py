"""Reference queries in DuckDB SQL, used by the tests to validate the Spark jobs' results.

Each query is named after its job and stored in the ``sql`` directory next to the job's code.
Queries refer to input tables by name. A ``$name`` placeholder inlines another file as a subquery.
"""

import re
from importlib.resources import files

_PACKAGES = ("spokewise.plans", "spokewise.streaming", "spokewise.operators")


def load_sql_spec(name: str) -> str:
    """Load the named query and expand its placeholders."""
    for package in _PACKAGES:
        path = files(package) / "sql" / f"{name}.sql"
        if path.is_file():
            return expand_placeholders(path.read_text(encoding="utf-8"))
    raise KeyError(name)


def expand_placeholders(sql: str) -> str:
    """Replace each ``$name`` placeholder with the corresponding subquery."""
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_sql_spec(match[1])})", sql)
