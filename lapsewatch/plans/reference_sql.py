"""DuckDB statements that state what a job returns, written from its definition.

Each ``sql/<job>.sql`` file holds one statement over the raw tables (as views
named ``transfers``, ``dayend_balance``, ``kyc``, ``train_labels``,
``scoring_accounts``, ``model_predictions``, ``submitted_scores`` and
``offer_catalog``). ``_common.sql`` defines the shared pieces: the population,
parsed transfers, in-period sides, in-period balances, valid labels and
unconflicted profiles. They are independent restatements, used to check the
Spark plans, and are never executed by the library itself.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    """The full statement for ``name``: shared definitions, then the job's own query."""
    common = (SQL_DIR / "_common.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"{common}\nSELECT * FROM (\n{body}\n)"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
