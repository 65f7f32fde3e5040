"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``.sql`` file is named after the job it checks; the feed jobs' SQL
lives in ``tallyspark.plans.feed_sql``.  Statements read the tables under
their own names.
"""

from __future__ import annotations

from importlib import resources


def _feed_sql() -> dict[str, str]:
    from tallyspark.plans import feed_sql
    return feed_sql.BY_JOB


def reference_sql(name: str) -> str:
    feed = _feed_sql()
    if name in feed:
        return feed[name]
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    files = [p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")]
    return sorted(set(files) | set(_feed_sql()))
