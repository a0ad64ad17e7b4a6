"""Discover jobs and their reference SQL queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

AREAS = (
    "intake",
    "dashboard",
    "quality",
    "gateways",
    "orders",
    "maintenance",
    "estimates",
    "streams",
)


def jobs(area: str | None = None) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the `jobs` module of one area, or of all areas."""
    modules = [
        import_module(f"{__package__}.{name}.jobs")
        for name in ([area] if area else AREAS)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """Load all SQL statements by name, inlining each `$name` reference as a subquery."""
    templates = {
        path.stem: Template(path.read_text(encoding="utf-8"))
        for path in Path(__file__).parent.glob("*/*.sql")
    }

    def render_sql(name: str) -> str:
        subqueries = {
            ref: f"(\n{render_sql(ref)})" for ref in templates[name].get_identifiers()
        }
        return templates[name].safe_substitute(subqueries)

    return {name: render_sql(name) for name in templates}
