"""Reference SQL implementations, in DuckDB's dialect, used to verify query results.

Each statement reads input tables by name and lists the statements it depends on in a ``uses`` line.
"""

import re
from importlib.resources import files


def load_reference_sql(name: str) -> str:
    """Load ``<name>.sql`` as one self-contained statement, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
