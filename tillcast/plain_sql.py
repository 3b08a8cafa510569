"""DuckDB SQL reference implementations of the exact jobs, used as a readable spec and an independent check.

Each statement is named after its job, lives in the ``sql`` folder next to it, and reads the input tables
as views. It may also reference the relations in ``plans/sql/shared``, which are prepended as CTEs.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    sql_files = (file for file in folder.iterdir() if file.name.endswith(".sql"))
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def _resolve_dependencies(sql: str, shared_ctes: dict[str, str]) -> list[str]:
    """Return the shared CTEs that a statement depends on, directly or transitively, in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql)
        if name in shared_ctes
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(shared_ctes[name], shared_ctes), name)
        )
    )


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs that a statement depends on."""
    shared_ctes = _read_sql_files(files("tillcast.plans") / "sql" / "shared")
    definitions = ",\n".join(
        f"{name} AS (\n{shared_ctes[name]})"
        for name in _resolve_dependencies(sql, shared_ctes)
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql}\n)" if definitions else sql


def load_statements() -> dict[str, str]:
    """Load every statement with its shared CTEs, keyed by job name."""
    sql_by_job = _read_sql_files(files("tillcast.plans") / "sql") | _read_sql_files(
        files("tillcast.streaming") / "sql"
    )
    return {name: with_shared_ctes(sql_by_job[name]) for name in sorted(sql_by_job)}
