"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

These statements favour clarity over scalability, which makes them an independent check on the Spark plans. Run them
on small samples only: several enumerate all pairs of rows. Each file may select from any other by name.
"""

import re
from importlib.resources import files

_SUFFIX = ".sql"


def names() -> list[str]:
    """Return the sorted names of all SQL statements, both job queries and their shared dependencies."""
    return sorted(
        entry.name.removesuffix(_SUFFIX)
        for entry in files(__name__).iterdir()
        if entry.name.endswith(_SUFFIX)
    )


def build_query(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies as common table expressions."""
    statement_names, cte_bodies = set(names()), {}

    def add_cte(statement_name: str) -> None:
        body = files(__name__).joinpath(statement_name + _SUFFIX).read_text()
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", body):
            if dependency in statement_names and dependency not in cte_bodies:
                add_cte(dependency)
        cte_bodies[statement_name] = body

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})"
        for cte_name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
