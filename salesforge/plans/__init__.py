"""Named jobs over a folder of input tables.

``JOBS`` maps each job name to its function of ``(spark, tables_dir)``.
``reference_sql(name)`` returns the DuckDB statement that states the same
result over the tables registered as views, where one exists.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str | None:
    path = os.path.join(SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path) as fh:
        return fh.read()


def sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


JOB_MODULES = ("reports", "profile", "lifecycle", "series", "exports", "forecast")


def jobs() -> dict:
    import importlib

    out = {}
    for modname in JOB_MODULES:
        mod = importlib.import_module(f"salesforge.plans.{modname}")
        for name in getattr(mod, "__all__", None) or dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and getattr(fn, "__module__", None) == mod.__name__ and not name.startswith(("_", "load_")):
                out[name] = fn
    return out
