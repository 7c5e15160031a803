"""Reference SQL for DuckDB, one file per query, named for what it computes.

Each file reads the stored tables registered as views under their own
names. ``{as_of}`` and similar placeholders are filled by ``load``.
Tests run these statements in DuckDB and compare them with the Spark
operators row for row.
"""

from __future__ import annotations

from importlib import resources


def load(name: str, **params: object) -> str:
    """The SQL text of one reference query with its parameters filled in."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return text.format(**{k: str(v) for k, v in params.items()})


def names() -> list[str]:
    """Names of all reference queries."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
