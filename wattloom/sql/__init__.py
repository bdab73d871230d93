"""Reference SQL, in the DuckDB dialect, that defines the expected result of each query.

Every package has one statement per query in its ``sql`` folder. The statements favor clarity, using
windows over entire keys and self-joins, and the tests validate the Spark jobs against them. The files
in this folder define the shared relations that many of them use.
"""

from __future__ import annotations

import re
from importlib.resources import files


def statement(
    package: str, name: str, shared_packages: tuple[str, ...] = ("wattloom",)
) -> str:
    """Load ``sql/<name>.sql`` from a package and prepend the shared relations it depends on as CTEs."""
    shared_relations = {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for shared_package in shared_packages
        for entry in (files(shared_package) / "sql").iterdir()
        if entry.name.endswith(".sql")
    }
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for relation in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if relation in shared_relations and relation not in ctes:
                collect_dependencies(shared_relations[relation])
                ctes[relation] = shared_relations[relation]

    query = (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    collect_dependencies(query)
    if not ctes:
        return query
    cte_definitions = ",\n".join(
        f"{relation} AS (\n{sql})" for relation, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{query})"
