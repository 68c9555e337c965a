"""Reference SQL of the analyses whose result is fully determined.

Each ``sql/<name>.sql`` file states, in DuckDB's dialect over views named
after the raw tables, what the analysis of the same name returns.  They serve
as an independent statement of the semantics that the Spark plans are tested
against; they are not used to compute anything.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{analysis name: SQL text}`` for every reference file."""
    folder = resources.files("meterflow.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
