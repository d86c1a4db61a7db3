"""Reference SQL for the checks, one DuckDB ``.sql`` file per check.

Each file states, over the raw tables registered as views under their own
names, what its check returns.  The tests compare the Spark result with it.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    out = {}
    for item in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
