"""DuckDB reference SQL for the named queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file is a standalone statement over views named like
the tables; a first line ``-- include: <name>`` prefixes the shared CTE chain
in ``sql/<name>.sql``.  Tests run them with DuckDB and compare the Spark result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = {"sample_chain", "sample_scoring", "sample_periods", "sample_consolidation", "sample_period_scoring", "sample_diagnostics", "all_partitions_chain", "sample_strategies", "sample_parameter_grid"}


def _load(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if first.startswith("-- include:"):
        return _load(first.split(":", 1)[1].strip()) + rest
    return text


def reference_sql() -> dict[str, str]:
    return {p.stem: _load(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem not in SHARED}
