"""Reference SQL of the jobs, one file per job named after it.

Each file states in plain SQL (DuckDB dialect, tables as views of their
names, default parameters) what its job returns; the tests compare every job
with its file.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


# Once the whole table has arrived, each of these streams' kept tables equals
# the named batch job's result, so the batch job's SQL states it too.
STREAM_BATCH_TWINS = {
}


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}


def stream_reference_sql() -> dict[str, str]:
    """SQL of each stream's final kept table: its own file, else its batch twin's."""
    sql = reference_sql()
    out = {name: sql[name] for name in sql if name.startswith("stream_")}
    out.update({name: sql[batch] for name, batch in STREAM_BATCH_TWINS.items()})
    return out
