"""Reference SQL, in the DuckDB dialect, for queries with exact results.

Each SQL file is named after its query, is stored in the same package, and may use the CTEs defined in ``terms.sql``.
The statements document the expected results, and the tests validate the queries against them.
"""

from collections.abc import Callable
from importlib.resources import files


def get_query_sql(query: Callable) -> str | None:
    """Return a SQL statement over the five input tables that is equivalent to ``query``, or None if unavailable."""
    sql_file = files(query.__module__) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    return f"{(files(__package__) / 'terms.sql').read_text('utf-8')}SELECT * FROM (\n{sql_file.read_text('utf-8')})"
