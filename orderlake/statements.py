"""Reference SQL statements defining each query's result for a fixed time and set of ranges.

They are written for DuckDB in UTC, independently of the Spark code, and the tests compare each
query against its statement. They are stored in the ``sql`` directories next to the queries. A
``${name}`` placeholder expands to the named statement as a subquery.
"""

import re
from collections.abc import Sequence
from pathlib import Path

SQL_FOLDERS = tuple(
    Path(__file__).parent / package / "sql" for package in ("plans", "streaming")
)


def _find_sql_files(folders: Sequence[Path]) -> dict[str, Path]:
    return {path.stem: path for folder in folders for path in folder.rglob("*.sql")}


def list_statements(folders: Sequence[Path] = SQL_FOLDERS) -> set[str]:
    """Return the names of all statements."""
    return set(_find_sql_files(folders))


def load_statement(name: str, folders: Sequence[Path] = SQL_FOLDERS) -> str:
    """Load a statement with placeholders expanded, ready to run on views named after the tables."""
    files = _find_sql_files(folders)

    def expand(statement_name: str) -> str:
        sql = files[statement_name].read_text(encoding="utf-8")
        return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{expand(match[1])})", sql)

    return expand(name)
