"""Reference SQL queries that define the expected output of the jobs.

Each job with an exact result has a ``sql/<job>.sql`` file in its package, in DuckDB's dialect. The
queries favour clarity over speed, and the tests compare the Spark jobs against them. A ``$name``
placeholder expands to the query in ``name.sql``.
"""

from pathlib import Path
from string import Template


def find_definition_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql_definition(name: str) -> str:
    """Return a self-contained query over the source tables, with placeholders inlined as subqueries."""
    template = Template(find_definition_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{load_sql_definition(ref)})" for ref in template.get_identifiers()}
    )
