"""Reference DuckDB SQL for the named queries, written independently of the Spark code.

A statement includes a file from ``shared_sql`` with ``${file}``, or with ``${file:name}`` to
substitute a table or column name for that file's ``$arg`` placeholder.
"""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?::(\w+))?\}")


def has_expected_sql(query_name: str) -> bool:
    return any(_PLANS_DIR.glob(f"*/{query_name}.sql"))


def load_expected_sql(query_name: str) -> str:
    """Load a query's reference SQL, a single statement over views named after the input tables."""
    (path,) = _PLANS_DIR.glob(f"*/{query_name}.sql")
    return expand_sql(path.read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    def resolve_include(match: re.Match) -> str:
        text = (_PLANS_DIR / "shared_sql" / f"{match[1]}.sql").read_text(
            encoding="utf-8"
        )
        return expand_sql(text.strip().replace("$arg", match[2] or ""))

    return _INCLUDE_PATTERN.sub(resolve_include, statement)
