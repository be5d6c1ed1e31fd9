"""Reference SQL for the jobs, as plain SQL over the landed tables.

Each job with a reference is a ``.sql`` file in ``sql/`` beside this module,
written against tables named like the landed ones (``live_quotes``,
``history_quotes``, ...).  Files may use the layer names ``gold`` and
``latest``; :func:`reference_sql` prepends their definitions as common table
expressions.  The layers ``silver`` and ``metrics`` have no SQL: the tests
compute them in plain Python, load them into DuckDB as tables, and compare the
answers of these statements with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

from quotelake.plans.common import AS_OF, ASSET

SQL_DIR = Path(__file__).with_name("sql")

# Layer names a reference statement may use, in dependency order.
_LAYERS = ("gold", "latest")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str, as_of: str = AS_OF, asset: str = ASSET) -> str:
    """The complete statement of job ``name`` with its layer CTEs prepended."""
    body = _strip_comments(_read(name)).format(as_of=as_of, asset=asset)
    needed = []
    text = body
    for layer in reversed(_LAYERS):
        if layer == name:
            continue
        if _mentions(text, layer):
            needed.append(layer)
            text = text + "\n" + _read(layer)
    ctes = [f"{layer} AS (\n{_strip_comments(_read(layer)).format(as_of=as_of, asset=asset)}\n)"
            for layer in _LAYERS if layer in needed]
    if not ctes:
        return body
    head = "WITH " + ",\n".join(ctes)
    stripped = body.lstrip()
    if stripped[:5].upper() == "WITH ":
        return head + ",\n" + stripped[5:]
    return head + "\n" + body


def _mentions(sql: str, layer: str) -> bool:
    return re.search(rf"\b(FROM|JOIN)\s+{layer}\b", _strip_comments(sql), re.IGNORECASE) is not None


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _LAYERS)


def needs_computed_layers(name: str) -> bool:
    """Whether the statement reads silver or metrics, which landed tables alone don't give."""
    sql = reference_sql(name)
    return _mentions(sql, "silver") or _mentions(sql, "metrics")
