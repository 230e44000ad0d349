"""DuckDB statements that state what some jobs return, for testing them.

Each ``.sql`` file sits in the ``sql`` folder beside the module that computes
the job and is named after the job.  The statements read the landed tables
as views named after them (purchases, shoppers, cheeses, utms,
sales_transformed, landing_lines) and use the jobs' default parameters.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("curdflow.functions", "curdflow.operators", "curdflow.sources", "curdflow.plans")


def load_oracles() -> dict[str, str]:
    out: dict[str, str] = {}
    for pkg in PACKAGES:
        folder = resources.files(pkg).joinpath("sql")
        if not folder.is_dir():
            continue
        for item in sorted(folder.iterdir(), key=lambda p: p.name):
            if item.name.endswith(".sql"):
                out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out


ORACLE_SQL = load_oracles()
