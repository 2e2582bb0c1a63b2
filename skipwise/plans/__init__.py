"""Pipelines built from the operators: feature views, training, scoring, monitoring.

Some pipelines ship a plain SQL statement (DuckDB dialect, one view per input
table) that states their result in the most direct form, such as a range join
instead of partials; tests compare the Spark pipeline with it. The statements
live beside the code they describe, in this package or in ``sources``,
``operators`` and ``streaming``.
"""

from __future__ import annotations

import re
from importlib import resources

_PACKAGES = ("skipwise.plans", "skipwise.sources", "skipwise.operators", "skipwise.streaming")


def _sql_file(name: str) -> str:
    for package in _PACKAGES:
        candidate = resources.files(package).joinpath(f"{name}.sql")
        if candidate.is_file():
            return candidate.read_text(encoding="utf-8")
    raise FileNotFoundError(f"no SQL statement named {name!r}")


def reference_sql(name: str) -> str:
    """Text of the SQL statement ``<name>.sql``.

    ``{feature_views}`` stands for the shared view definitions of
    ``feature_views.sql``; ``{include:other}`` for the statement ``other.sql``.
    """
    text = _sql_file(name).replace("{feature_views}", _sql_file("feature_views"))
    return re.sub(r"\{include:(\w+)\}", lambda m: reference_sql(m.group(1)), text)
