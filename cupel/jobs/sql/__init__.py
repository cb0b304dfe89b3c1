"""What each job returns, stated a second time in plain DuckDB SQL. The tests compare the two.

A statement reads the extracts as views under their names, and may use the tables in ``_shared.sql``.
It says what the result is and pays no heed to scale.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]"
_TRIMMED_TEXT_SQL = (
    f"regexp_replace($text, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"
)
_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)"
_IS_NUMBER_SQL = rf"regexp_full_match({_TRIMMED_TEXT_SQL}, '[+-]?(\d+\.?\d*|\.\d+)')"

# Shorthands that a statement can apply to a column. Times are UTC, without a zone.
_MACROS = {
    "read_time": rf"""CASE
        WHEN regexp_full_match({_TRIMMED_TEXT_SQL}, '{_LOCAL_TIME_PATTERN}?') THEN try_cast({_TRIMMED_TEXT_SQL} AS TIMESTAMP)
        WHEN regexp_full_match({_TRIMMED_TEXT_SQL}, '{_LOCAL_TIME_PATTERN}(Z|[+-]\d\d(:?\d\d)?)')
            THEN timezone('UTC', try_cast({_TRIMMED_TEXT_SQL} AS TIMESTAMPTZ))
    END""",
    "read_money": f"CASE WHEN {_IS_NUMBER_SQL} THEN try_cast({_TRIMMED_TEXT_SQL} AS DECIMAL(12,2)) END",
    "read_count": rf"""CASE WHEN {_IS_NUMBER_SQL}
        THEN try_cast(regexp_extract({_TRIMMED_TEXT_SQL}, '^[+-]?') || '0' || regexp_extract({_TRIMMED_TEXT_SQL}, '^[+-]?(\d*)', 1) AS INT)
    END""",
}


def load_statements(folder: Path = SQL_DIR) -> dict[str, str]:
    """The self-contained statement of each ``.sql`` file in a folder, by the file's name."""
    shared = (SQL_DIR / "_shared.sql").read_text(encoding="utf-8")
    return {
        file.stem: _expand_macros(
            f"{shared}SELECT * FROM (\n{file.read_text(encoding='utf-8')})"
        )
        for file in sorted(folder.glob("[a-z]*.sql"))
    }


def _expand_macros(sql: str) -> str:
    call = rf"\b({'|'.join(_MACROS)})\(([\w.]+)\)"
    return re.sub(call, lambda match: _MACROS[match[1]].replace("$text", match[2]), sql)
