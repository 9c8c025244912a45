"""Reference implementations of the queries in DuckDB SQL. Tests compare each query with its reference.

Input tables are exposed as views with the same names. ``${name}`` expands to the statement in ``name.sql``.
"""

from importlib.resources import files
from string import Template


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its references to other statements."""
    template = Template(
        (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
    )
    return template.substitute(
        {
            dependency: load_statement(dependency)
            for dependency in template.get_identifiers()
        }
    )


def has_statement(name: str) -> bool:
    return (files(__package__) / f"{name}.sql").is_file()
