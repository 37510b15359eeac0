"""DuckDB SQL implementations of the plans, used to validate their results independently.

Each file is named after its result and reads the input tables as views. A ``-- with: a, b``
directive includes the files with those names from ``shared/`` as CTEs.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_WITH_DIRECTIVE_PATTERN = re.compile(r"^-- with: (.+)$", re.MULTILINE)


def load_statements(sql_dir: Path = _SQL_DIR) -> dict[str, str]:
    """Load each SQL file in ``sql_dir`` as a self-contained statement, keyed by file stem."""
    return {
        path.stem: add_shared_ctes(path.read_text("utf-8"))
        for path in sorted(sql_dir.glob("*.sql"))
    }


def add_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that ``query`` depends on."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_shared_ctes(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_shared_ctes(query: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    for directive in _WITH_DIRECTIVE_PATTERN.findall(query):
        for name in directive.split(", "):
            sql = (_SQL_DIR / "shared" / f"{name}.sql").read_text("utf-8")
            ctes |= _resolve_shared_ctes(sql) | {name: sql}
    return ctes
