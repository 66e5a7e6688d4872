"""Reference SQL queries, in DuckDB's dialect, that specify what the jobs compute.

Each query lives in the ``sql`` directory next to the code it specifies, and is written for clarity, not
scale. The tests compare the Spark results against them. ``{{name}}`` inlines another query as a subquery.
"""

import re
from pathlib import Path

SPECIFICATIONS_DIR = Path(__file__).parent


def load(*directories: Path) -> dict[str, str]:
    """Load all queries under the directories (the library's by default), with placeholders expanded."""
    templates = {
        path.stem: path.read_text()
        for directory in directories or [SPECIFICATIONS_DIR]
        for path in directory.glob("*/sql/*.sql")
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in sorted(templates)}
