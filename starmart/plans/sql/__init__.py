"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file reads the staging tables by their names (``raw_data``,
``raw_data_delta``).  Files whose first line is ``-- uses: star`` select from the
star tables, which ``star.sql`` defines as common table expressions.  The test
suite runs these statements in DuckDB and compares them with the Spark queries.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The complete, self-contained reference statement for query ``name``."""
    text = (_HERE / f"{name}.sql").read_text()
    if text.startswith("-- uses: star"):
        star = (_HERE / "star.sql").read_text().strip().rstrip(",")
        body = text.split("\n", 1)[1].strip()
        if body.upper().startswith("WITH "):
            return f"WITH {star},\n{body[5:]}"
        return f"WITH {star}\n{body}"
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "star")
