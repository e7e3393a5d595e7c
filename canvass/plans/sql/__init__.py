"""Plain SQL statements of what several jobs compute, over the input tables
registered as views under their own names. They state each result without
Spark and serve as independent checks of the jobs.

A line ``-- include: NAME`` is replaced by the text of ``NAME.sql`` (shared
common-table expressions).
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The statement of ``name``.sql with its includes expanded."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    lines = []
    for line in text.splitlines():
        if line.strip().startswith("-- include:"):
            lines.append(load(line.split(":", 1)[1].strip()))
        else:
            lines.append(line)
    return "\n".join(lines)


def available() -> list[str]:
    """Names of the full statements (shared fragments start with an underscore)."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
