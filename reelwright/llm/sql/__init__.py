"""What the queries compute, stated plainly in DuckDB SQL where SQL can. The tests compare the two."""

from importlib.resources import files


def get_statement(name: str) -> str:
    """The statement for the query function of that name."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
