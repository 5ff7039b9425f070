"""Reference SQL (DuckDB dialect) stating what a report returns.

Each ``sql/<report>.sql`` file is an independent statement of one report over
the input tables registered as views under their own names. A file that does not
open with its own ``WITH`` may use the tables of ``sql/shared/fund_tables.sql``,
which are put before it. Tests run it with DuckDB next to the Spark job and
compare the rows.
"""

from __future__ import annotations

from importlib import resources

DIRECT_GROWTH = " AND scheme_plan = 'Direct' AND scheme_option = 'Growth'"
# Reports that compare plans or options, and so read every active scheme.
ALL_ACTIVE = {"direct_regular_comparison", "growth_idcw_comparison"}


def oracle_queries() -> dict[str, str]:
    """Report name -> SQL text, for every report that has reference SQL."""
    folder = resources.files("navlens.plans") / "sql"
    shared = (folder / "shared" / "fund_tables.sql").read_text(encoding="utf-8")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            name, text = entry.name[:-4], entry.read_text(encoding="utf-8")
            body = text.split("\n", 1)[1]
            cohort = "" if name in ALL_ACTIVE else DIRECT_GROWTH
            out[name] = text if body.lstrip().startswith("WITH") else shared.replace("$cohort", cohort) + body
    return out
