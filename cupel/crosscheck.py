"""Second statements of the queries, in DuckDB's SQL, for testing them against.

Each package keeps one `sql/<name>.sql` per query. A statement reads the tables of an extract as
views, and may read other statements by their names.
"""

import re
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class SqlStatementRegistry:
    """The statements of this library, and of any folders that are laid out like it."""

    def __init__(self, *more_roots: Path):
        roots = (Path(__file__).parent, *more_roots)
        self._files = {
            path.stem: path for root in roots for path in root.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def text(self, name: str) -> str:
        """One runnable statement: the named one, preceded by those that it builds on."""
        parts: dict[str, str] = {}
        self._gather(name, parts)
        definitions = ",\n".join(
            f"{part} AS (\n{text})" for part, text in parts.items()
        )
        return f"WITH {definitions}\nSELECT * FROM {name}"

    def _gather(self, name: str, parts: dict[str, str]) -> None:
        text = self._files[name].read_text(encoding="utf-8")
        for used in _TABLE_NAME_PATTERN.findall(text):
            if used in self and used not in parts:
                self._gather(used, parts)
        parts[name] = text
