"""Reference SQL of the jobs, for DuckDB over the service tables registered as views.

Each ``<job>.sql`` beside the jobs states what that job returns; tests compare the Spark job
with it. Jobs whose result is not fixed (generation, streaming, approximate search) have none.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
