"""Reference implementations of the queries in DuckDB SQL, used to validate results independently.

`sql/<name>.sql` reads the input tables as views. A `-- uses: a, b` line declares dependencies on
other definitions, which become named CTEs. The SQL favours obvious correctness over scalability.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definitions() -> list[str]:
    """List the names of all SQL definitions, both queries and their shared dependencies."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def load_definition(name: str) -> str:
    """Load the named definition as a self-contained SQL statement."""
    return prepend_dependencies(_read(name))


def prepend_dependencies(statement: str) -> str:
    """Prepend the direct and transitive dependencies of `statement` as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            if name not in dependencies:
                collect_dependencies(_read(name))
                dependencies[name] = _read(name)

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
