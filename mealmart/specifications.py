"""Reference DuckDB SQL that defines each job's expected output, without optimizing for scale.

A job ``run_<name>`` is specified by the file ``<name>.sql`` next to its code, and the tests compare
their results. A file declares its dependencies in a line ``-- uses: one, another``. With
``one as table``, the files listed after it read the result of ``one`` in place of that input table.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether a SQL specification exists for ``name``."""
    return name in _list_sql_files()


def build_sql(name: str) -> str:
    """Build a self-contained query over the input tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{step.split()[-1]} AS (\n{_read_sql_file(step)})"
        for step in dict.fromkeys(_steps(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _steps(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in dependency order, followed by ``name``."""
    deps = [
        step.strip()
        for line in _USES_PATTERN.findall(_read_sql_file(name))
        for step in line.split(",")
    ]
    return [step for dep in deps for step in _steps(dep)] + [name]


def _read_sql_file(name: str) -> str:
    return _list_sql_files()[name.split()[0]].read_text(encoding="utf-8")


@cache
def _list_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
