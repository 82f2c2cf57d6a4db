"""Access to the SQL statements kept beside the jobs.

Several jobs have an equivalent SQL statement, written for DuckDB over the
same tables registered as views under their own names. The statements are
the jobs' specification in a second language and are used to test them.
"""

from __future__ import annotations

from importlib import resources


def statement(package: str, name: str) -> str:
    """The SQL statement ``<name>.sql`` stored in ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()
