"""Jobs: operators wired to inputs and outputs, as a data team schedules them.

``sql/<job>.sql`` holds, for most jobs, a brute-force DuckDB statement of the
job's result over views named like the input tables; the tests compare each
job with it.
"""

from pathlib import Path

_SQL = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The DuckDB statement of a job's result, from ``sql/<name>.sql``."""
    return (_SQL / f"{name}.sql").read_text()
