"""Reference SQL implementations of the queries.

Each ``sql/<name>.sql`` file, next to the code it describes, defines one relation in DuckDB SQL over the tables in a
data directory. The files favour clarity over scale, and the tests validate the Spark jobs against them.

A file declares its dependencies in ``-- uses:`` lines. It can also use ``${name}`` to inline and re-evaluate a
relation, with the file's own common table expressions (CTEs) overriding dependencies of the same name.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_CTE_PATTERN = re.compile(r"(\w+) AS \($", re.MULTILINE)
_INLINE_RELATION_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by relation name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def standalone_sql(name: str, predefined: Collection[str] = ()) -> str:
    """Build a single query for the named relation, with a CTE for every dependency not in ``predefined``."""
    resolved: dict[str, str] = {}

    def resolve(relation: str) -> None:
        if relation in predefined or relation in resolved:
            return
        sql = definitions()[relation]
        for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            resolve(dependency)
        resolved[relation] = _INLINE_RELATION_PATTERN.sub(
            lambda match: standalone_sql(match[1], _CTE_PATTERN.findall(sql)), sql
        )

    resolve(name)
    ctes = ",\n".join(f"{relation} AS (\n{sql})" for relation, sql in resolved.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
