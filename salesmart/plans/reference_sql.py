"""Reference SQL (DuckDB dialect) stating what many jobs return; the tests compare the jobs with it.

Each ``sql/<job>.sql`` file is one query over the landed inputs registered as
views (``order_rows``, ``customer_rows``, ``product_rows``, ``order_feed``,
``sheet_cells``). A file whose first line is ``-- over: gold`` reads the
silver and gold layers defined in ``sql/_gold_chain.sql``, which is put in
front of it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
GOLD_MARKER = "-- over: gold"


def load(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    if text.startswith(GOLD_MARKER):
        chain = (SQL_DIR / "_gold_chain.sql").read_text(encoding="utf-8")
        return chain + "\n" + text
    return text


def all_queries() -> dict[str, str]:
    return {p.stem: load(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
