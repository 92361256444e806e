"""Reference SQL implementations of some corpus queries, in DuckDB's dialect."""

from importlib.resources import files


def load_reference_sql(name: str) -> str:
    """Load the statement in ``<name>.sql``, which references its input tables by name."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
