"""Reference SQL implementations of the queries, in the DuckDB dialect.

Each ``NAME.sql`` sits next to the Spark code it describes and is not designed to scale. Tests compare their results.
A ``-- uses: a, b`` directive on the first line makes the statements ``a`` and ``b`` available as CTEs.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_sql_statement(name: str) -> str:
    """Build a self-contained SELECT over the input tables, with its dependencies inlined as CTEs."""
    files = find_sql_files()
    cte_bodies: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = files[cte_name].read_text(encoding="utf-8")
        if body.startswith(_USES_PREFIX):
            for dependency in (
                body.partition("\n")[0].removeprefix(_USES_PREFIX).split(",")
            ):
                add_cte(dependency.strip())
        cte_bodies.setdefault(cte_name, body)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
