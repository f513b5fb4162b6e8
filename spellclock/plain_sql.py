"""Independent reference implementations of the queries in plain DuckDB SQL.

Each statement lives in the `sql` folder of the package that defines its query. The statements favour clarity over
scalability and are used to test the Spark jobs. A `{{name}}` placeholder expands to the contents of `name.sql`.
"""

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the named statement exists. Sampled, approximate and model-based queries have none."""
    return name in _SQL_FILES


def render_statement(name: str) -> str:
    """Return the named statement with all placeholders expanded. It expects a view named after each input table."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: render_statement(match.group(1)),
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
