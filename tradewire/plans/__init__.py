"""Named jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame."""

from importlib import resources


def reference_sql(name: str) -> str:
    """SQL (DuckDB dialect) stating what the named job returns, used to test it."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
