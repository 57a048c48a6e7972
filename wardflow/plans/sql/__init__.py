"""Reference implementations of the jobs in plain DuckDB SQL, not optimized for scale.

The statements serve as a readable specification, and the tests compare each job with the SQL file
of the same name. A `-- uses: a, b` line makes those other files available to a statement as CTEs.
"""

import re
from importlib.resources import files


def _read_statement(name: str) -> str:
    return (files(__package__) / f"{name}.sql").read_text()


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.*)$", _read_statement(name), re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return [
        *(
            dep
            for direct_dep in direct_deps
            for dep in _resolve_dependencies(direct_dep)
        ),
        name,
    ]


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    filenames = (entry.name for entry in files(__package__).iterdir())
    return sorted(
        filename.removesuffix(".sql")
        for filename in filenames
        if filename.endswith(".sql")
    )


def build_standalone_sql(name: str) -> str:
    """Return a statement with its dependencies as CTEs, ready to run on the source tables."""
    ctes = (
        f"{cte_name} AS (\n{_read_statement(cte_name)})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
