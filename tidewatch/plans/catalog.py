"""Look up predefined queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_DOMAINS = (
    "stocks",
    "users",
    "searches",
    "sensors",
    "weather",
    "messages",
    "monitoring",
    "services",
)
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def queries() -> dict[str, Query]:
    """Return the public functions of each domain's ``queries`` module, keyed by name."""
    modules = (import_module(f"{__package__}.{domain}.queries") for domain in _DOMAINS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def load_reference_sql(name: str) -> str | None:
    """Load the DuckDB SQL in ``<name>.sql``, if any, expanding each ``${other}`` to a subquery."""
    sql_path = next(Path(__file__).parent.glob(f"*/{name}.sql"), None)
    if sql_path is None:
        return None
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_reference_sql(match[1])})", sql_path.read_text("utf-8")
    )
