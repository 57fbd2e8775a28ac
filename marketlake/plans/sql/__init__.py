"""DuckDB statements that state what some jobs return, used to test them.

Each ``<job>.sql`` runs over views named after the input tables.  A token
``{{name}}`` stands for the shared common-table expressions in ``name_cte.sql``.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """The test statement of job ``name``."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    while "{{" in text:
        start = text.index("{{")
        part = text[start + 2:text.index("}}", start)]
        cte = resources.files(__package__).joinpath(f"{part}_cte.sql").read_text().strip()
        text = text.replace("{{" + part + "}}", cte)
    return text


def available() -> list[str]:
    """Names of all jobs that have a test statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.endswith("_cte.sql"))
