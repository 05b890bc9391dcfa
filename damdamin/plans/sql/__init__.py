"""Reference results of jobs, written as DuckDB SQL over the input tables
(each registered as a view under its own name).  Each file computes exactly
what the job of the same name returns, by an independent single-machine
route, and serves as that job's test oracle on small tables."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Names of all jobs with reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
