"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each ``.sql`` file beside this module computes, over the input tables
registered as views under their own names, the rows one job must return.
The test suite runs both and compares them as multisets. ``{decoded_events}``
stands for the payload decoder in ``decoded_events.sql``, a part of many of them.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The reference SQL named ``name`` (file ``name.sql`` in this package)."""
    folder = resources.files(__package__)
    text = folder.joinpath(f"{name}.sql").read_text()
    return text.replace("{decoded_events}", folder.joinpath("decoded_events.sql").read_text())


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql") and p.name != "decoded_events.sql")
