"""Reference implementations of some corpus jobs in plain DuckDB SQL, not designed to scale."""

from importlib import resources


def get_job_sql(name: str) -> str:
    """Return the SQL statement for the named job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
