"""Independent reference implementations of the predefined queries in DuckDB SQL.

A query's reference SQL is `sql/<function name>.sql` in its own package. It runs over the input tables
and may use the views in `shared_views.sql`. The tests compare each query's result with the reference result.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_expected_sql(query: Callable) -> bool:
    return (
        query.__module__.startswith(f"{__package__}.")
        and _get_sql_resource(query).is_file()
    )


def expected_sql(query: Callable) -> str:
    return with_shared_views(_get_sql_resource(query).read_text(encoding="utf-8"))


def with_shared_views(statement: str) -> str:
    views = files(__package__).joinpath("shared_views.sql").read_text(encoding="utf-8")
    return f"{views}\nSELECT * FROM (\n{statement}\n)"


def _get_sql_resource(query: Callable) -> Traversable:
    package = query.__module__.rpartition(".")[0]
    return files(package).joinpath("sql", f"{query.__name__}.sql")
