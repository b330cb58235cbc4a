"""Reference DuckDB SQL definitions of the jobs, not optimized for scale. Tests validate job output against them."""

from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__) / "sql"


def load_sql_definition(name: str) -> str:
    """Load ``sql/<name>.sql``, recursively replacing each ``$part`` with the contents of ``sql/parts/<part>.sql``."""
    template = Template((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip())
    return template.substitute(
        {
            part: load_sql_definition(f"parts/{part}")
            for part in template.get_identifiers()
        }
    )


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a SQL definition."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.is_file()
    )
