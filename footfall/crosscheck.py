"""DuckDB reference SQL for validating query results against a second engine.

Each package keeps its statements in ``sql/<name>.sql``. They read the raw inputs as views of the
same names and favour readability over scalability. A ``-- uses:`` directive lists a statement's
dependencies. A ``${name}`` placeholder inlines another statement in full, so that it can run on
sessions that the enclosing query has redefined.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE_RE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_RE = re.compile(r"\$\{(\w+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies as common table expressions."""
    sql_files, ctes = _find_sql_files(), {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in _USES_DIRECTIVE_RE.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        sql = _PLACEHOLDER_RE.sub(lambda match: build_statement(match[1]), sql)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
