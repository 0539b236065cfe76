"""Independent reference implementations of the queries in plain DuckDB SQL.

Each package keeps its statements in ``definitions/<query>.sql``. They are written for clarity
rather than scale, and the tests compare the Spark results against them. Inputs are registered as
views under their own names. ``${name}`` inlines another file's statement as a subquery; files
that start with an underscore are only used as such subqueries.
"""

import re
from pathlib import Path


def load_sql_definitions() -> dict[str, str]:
    """Return the fully expanded reference SQL for each query that has one, keyed by query name."""
    sql_files = {
        path.stem: path for path in Path(__file__).parent.glob("*/definitions/*.sql")
    }

    def render_sql(name: str) -> str:
        template = sql_files[name].read_text(encoding="utf-8")
        return re.sub(
            r"\$\{(\w+)\}", lambda match: f"(\n{render_sql(match[1])})", template
        )

    return {
        name: render_sql(name) for name in sorted(sql_files) if not name.startswith("_")
    }
