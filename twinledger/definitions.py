"""Reference definitions of the jobs in plain DuckDB SQL, used by tests to verify job output.

Each definition is stored in ``sql/<job>.sql`` next to the job's module. It favours clarity over
performance and shares no code with the job. ``{{other}}`` inlines another file in parentheses,
and ``{{other(column)}}`` also substitutes ``column`` for that file's ``$1`` placeholder.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)(?:\(([\w.]+)\))?\}\}")


class Definitions:
    """SQL files from the library and any additional directories, indexed by name."""

    def __init__(self, *extra_dirs: Path):
        search_dirs = (Path(__file__).parent, *extra_dirs)
        self._files = {
            file.stem: file for root in search_dirs for file in root.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def sql(self, name: str, argument: str | None = None) -> str:
        """Render a self-contained statement over the input tables, expanding all includes."""
        template = (
            self._files[name]
            .read_text(encoding="utf-8")
            .replace("$1", argument or "$1")
        )
        return _INCLUDE.sub(lambda match: f"(\n{self.sql(*match.groups())})", template)
