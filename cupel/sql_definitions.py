"""Reference SQL definitions of each job's output, written in DuckDB's dialect against a snapshot's tables.

Each package stores them in its ``sql`` directory, one file per job. They define the expected results without
optimizing for scale, so they serve as both documentation and an independent test oracle. A first line of
``-- uses: a, b`` declares dependencies on other definitions, which the file reads as tables.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def find_definition_files() -> dict[str, Path]:
    """Map each definition name to its SQL file."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_statement(name: str, *extra_files: Path) -> str:
    """Build a self-contained statement with dependencies as CTEs. ``extra_files`` supply additional definitions."""
    files = find_definition_files() | {path.stem: path for path in extra_files}
    queries: dict[str, str] = {}

    def load_definition(definition_name: str) -> None:
        if definition_name in queries:
            return
        sql = files[definition_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            dependencies, sql = sql.removeprefix(_USES_DIRECTIVE).split("\n", 1)
            for dependency in dependencies.split(","):
                load_definition(dependency.strip())
        queries[definition_name] = sql.strip()

    load_definition(name)
    main_query = queries.pop(name)
    if not queries:
        return main_query
    ctes = ",\n".join(
        f"{dependency} AS (\n{query}\n)" for dependency, query in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{main_query}\n)"
