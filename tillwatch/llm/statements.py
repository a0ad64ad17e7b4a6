"""DuckDB reference queries that define the expected output of some jobs."""

from pathlib import Path


def load_statement(name: str) -> str:
    """Read the SQL statement from `<name>.sql` in this module's directory."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
