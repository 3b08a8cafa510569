"""DuckDB SQL reference implementations of two jobs, used as readable specifications and independent checks."""

from importlib.resources import files

_FOLDER = files("tillcast.llm") / "sql"

BENCHMARK_CONTAMINATION = (_FOLDER / "benchmark_contamination.sql").read_text(
    encoding="utf-8"
)
NEAR_DUPLICATE_GROUPS = (_FOLDER / "near_duplicate_groups.sql").read_text(
    encoding="utf-8"
)
