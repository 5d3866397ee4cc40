"""Reference SQL that specifies the expected result of each query.

The statements run in DuckDB over a snapshot's tables and are written for clarity rather than scale.
The tests validate the Spark jobs against them. Each is stored in the ``sql`` directory next to its
query, and may include a shared fragment from the package's top-level ``sql`` directory as ``{{name}}``.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def _expand_includes(path: Path) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _expand_includes(_PACKAGE / "sql" / f"{match[1]}.sql"),
        path.read_text("utf-8"),
    )


def list_spec_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(path.stem for path in _PACKAGE.glob("*/sql/*.sql"))


def spec_sql(name: str) -> str:
    """Return a query's reference SQL as a single self-contained ``SELECT``."""
    for path in _PACKAGE.glob(f"*/sql/{name}.sql"):
        return _expand_includes(path)
    raise KeyError(name)
