"""Structured Streaming jobs over the live feed and over arriving raw lines.

``sql/<job>.sql`` states, in DuckDB SQL over the whole input, what each
stream's final result must equal once all input is processed.
"""

from pathlib import Path

_SQL = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The DuckDB statement of a stream's final result, from ``sql/<name>.sql``."""
    return (_SQL / f"{name}.sql").read_text()
