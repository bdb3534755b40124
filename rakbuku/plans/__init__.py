"""The loyalty reports and models, one module per family of jobs.

Each module exposes core functions over a ``Tables`` handle and, for every
report, a function ``name(spark, data_dir, **params)`` returning a lazy
DataFrame.  Where a report can be stated in plain SQL, a ``name.sql`` file
beside the module holds that statement (DuckDB dialect, default parameters)
as an independent reference used by the tests.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = (Path(__file__).parent, Path(__file__).parent.parent / "streaming")


def reference_sql(name: str) -> str:
    """Text of the reference SQL statement ``name.sql`` kept beside the jobs."""
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise FileNotFoundError(name)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))
