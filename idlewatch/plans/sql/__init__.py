"""Reference implementations of the jobs in plain DuckDB SQL, not optimised for scale.

Each file is one ``SELECT``, named after its result. A first line ``-- uses: a, b`` declares other
files as dependencies, readable as tables. The tests compare every job with its reference query.
"""

from collections.abc import Iterator
from importlib import resources

_USES_PREFIX = "-- uses:"


def names() -> set[str]:
    """Return the names of all SQL statements."""
    file_names = (entry.name for entry in resources.files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}


def build_statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql(cte)})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> Iterator[str]:
    first_line = _read_sql(name).partition("\n")[0]
    if first_line.startswith(_USES_PREFIX):
        for dependency in first_line.removeprefix(_USES_PREFIX).split(","):
            yield from _resolve_dependencies(dependency.strip())
    yield name


def _read_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
