"""SQL (DuckDB dialect) stating what several named queries return.

Each ``NAME.sql`` file reads the app's tables as views named after them and
states the result of the query ``NAME`` independently of the Spark plan. The
test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
