"""DataFrame-to-DataFrame metrics.  No operator runs an action; sinks and
jobs decide when plans execute."""

from importlib import resources as _resources


def sql_text(name: str) -> str:
    """Plain SQL stating what report ``name`` returns over tables registered
    under their relation names, at the default reporting date; kept beside
    the operators as an independent statement of each report."""
    return _resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()


def sql_names() -> list[str]:
    """Names of the reports that have a SQL statement."""
    folder = _resources.files(__name__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
