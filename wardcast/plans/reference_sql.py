"""DuckDB reference SQL for the queries whose result plain SQL can state.

Each ``<query>.sql`` file in ``sql/`` computes the same table as the Spark
query of that name, over the source tables registered as views under their
own names.  The test suite runs both and compares them.

Stages that many queries build on (population, cases, bed history, ...) are
written once as lists of common table expressions in ``sql/shared/``.  A file
names the stages it builds on in a ``-- uses: a, b`` line; the stages (and the
stages they use in turn) are placed in front of the file's own expressions,
so every composed text is one self-contained statement.
"""

from __future__ import annotations

import re
from importlib import resources

_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.M)
_LEADING_WITH = re.compile(r"^\s*WITH(\s+RECURSIVE)?\s", re.I)


def _uses(text: str) -> list[str]:
    found = _USES.search(text)
    return [n.strip() for n in found.group(1).split(",") if n.strip()] if found else []


def _body(text: str) -> str:
    """The statement without its leading comment lines."""
    lines = text.splitlines()
    while lines and (not lines[0].strip() or lines[0].lstrip().startswith("--")):
        lines.pop(0)
    return "\n".join(lines)


def _order(names: list[str], shared: dict[str, str]) -> list[str]:
    """Stages in dependency order, each once."""
    done: list[str] = []

    def visit(name: str) -> None:
        if name in done:
            return
        for dep in _uses(shared[name]):
            visit(dep)
        done.append(name)

    for n in names:
        visit(n)
    return done


def compose(text: str, shared: dict[str, str]) -> str:
    stages = _order(_uses(text), shared)
    if not stages:
        return text
    ctes = ",\n".join(_body(shared[s]).rstrip().rstrip(",") for s in stages)
    body = _body(text)
    head = "\n".join(line for line in text.splitlines() if line.startswith("--"))
    if _LEADING_WITH.match(body):
        rest = _LEADING_WITH.sub("", body, count=1)
        return f"{head}\nWITH RECURSIVE\n{ctes},\n{rest}"
    return f"{head}\nWITH RECURSIVE\n{ctes}\n{body}"


def reference_sql() -> dict[str, str]:
    folder = resources.files("wardcast.plans") / "sql"
    shared = {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in (folder / "shared").iterdir()
        if entry.name.endswith(".sql")
    }
    return {
        entry.name[: -len(".sql")]: compose(entry.read_text(encoding="utf-8"), shared)
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
