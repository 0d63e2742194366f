"""Reference DuckDB queries for job results, stored in the ``sql`` directory next to each job's code.

They are written for clarity rather than scale and share no code with the jobs; the tests compare
their results. A query can include another with ``$name``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a job has a reference query. Estimates, samples and most models have no exact SQL equivalent."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a job's reference query with includes expanded. It expects views named after the input tables."""
    return re.sub(
        r"\$(\w+)",
        lambda match: load_statement(match[1]),
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
