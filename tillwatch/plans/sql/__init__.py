"""Reference DuckDB SQL for the queries, written against views named after the landed tables.

The statements favour clarity over scalability, and the tests compare each query's result with its reference SQL.
A ``$name`` placeholder expands to the query or expression in ``name.sql``.
"""

from importlib.resources import files
from string import Template


def get_sql_statement(name: str) -> str:
    """Return the named SQL statement with its placeholders recursively expanded."""
    template = Template(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return template.substitute(
        {
            placeholder: f"(\n{get_sql_statement(placeholder)})"
            for placeholder in template.get_identifiers()
        }
    )
