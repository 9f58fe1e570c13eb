"""Plain SQL definitions of the queries, in DuckDB's dialect.

Each ``NAME.sql`` lies beside the code that computes the same rows, and the tests compare the two.
``${other}`` in a file stands for the text of ``other.sql``.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def get_sql_definition(name: str) -> str:
    """The full statement of one definition."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {part: get_sql_definition(part) for part in template.get_identifiers()}
    )


def list_definition_names() -> list[str]:
    return sorted(_SQL_FILES)
