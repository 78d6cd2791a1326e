"""Load the DuckDB reference queries stored alongside the code, which provide a simpler implementation of each result.

Queries refer to input tables by name. A first-line directive such as ``-- uses: trade_figures`` declares
dependencies on other SQL files; ``-- uses: pull_cells as records`` gives a dependency an alias.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"\A-- uses: (.+)$", re.MULTILINE)


@cache
def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_sql(name: str) -> str:
    """Return the named query with its dependencies inlined as CTEs."""
    query = sql_files()[name].read_text(encoding="utf-8")
    uses_match = _USES_PATTERN.match(query)
    if not uses_match:
        return query
    dependencies = (entry.split(" as ") for entry in uses_match.group(1).split(", "))
    ctes = ",\n".join(
        f"{names[-1]} AS (\n{load_sql(names[0])})" for names in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"
