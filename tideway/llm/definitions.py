"""What the corpus queries return, stated in DuckDB SQL where SQL can state it. The tests compare the two."""

from importlib.resources import files


def load_sql(name: str) -> str:
    """The SQL of ``sql/<name>.sql``, over views named like the tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
