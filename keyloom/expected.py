"""Independent reference queries in DuckDB SQL, used to verify job output in tests.

Each query is in a `.sql` file named after the job, next to the job's module. It reads the input tables by name
and may use the views in `common.sql`. `$PADDING` is a placeholder for the characters removed by trimming.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_TRIM_CHARS_SQL = "decode('{}'::BLOB)".format(
    "".join(f"\\x{code:02X}" for code in range(0x21))
)


def get_expected_sql(job: Callable) -> str | None:
    """Return a self-contained reference query for a job run with defaults, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        with_common_views(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def with_common_views(query: str) -> str:
    views = Path(__file__).with_name("common.sql").read_text(encoding="utf-8")
    return f"{views}\nSELECT * FROM (\n{query})".replace("$PADDING", _TRIM_CHARS_SQL)
