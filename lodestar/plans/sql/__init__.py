"""DuckDB SQL that states what each query returns, one ``<query>.sql`` file per query.

The statements read the tables as views named after them (``corpus_lines``,
``impact_records``, ...). They are brute-force restatements used to test the
Spark queries, not part of any job.
"""

from __future__ import annotations

from importlib import resources


def brute_force_sql() -> dict[str, str]:
    """Every statement in this folder, keyed by query name."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
