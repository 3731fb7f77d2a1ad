"""Discovery of jobs and their reference SQL queries."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from backbeat import plans

type Job = Callable[..., DataFrame]

_USES_PATTERN = re.compile(r"^-- uses: (\w+)(?: as (\w+))?$", re.MULTILINE)


def jobs() -> dict[str, Job]:
    """Return this package's public functions that take ``(spark, data_dir, work_dir)``, keyed by name."""
    jobs_by_name = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, job in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            leading_params = list(inspect.signature(job).parameters)[:3]
            if leading_params == [
                "spark",
                "data_dir",
                "work_dir",
            ] and not name.startswith("_"):
                jobs_by_name[name] = job
    return dict(sorted(jobs_by_name.items()))


def sql_files() -> dict[str, Path]:
    """Return the paths of this package's ``.sql`` files, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` as a single DuckDB query over views named after the input tables.

    A ``-- uses: other`` (or ``other as alias``) directive includes another file as a CTE.
    """
    files, ctes = sql_files(), {}

    def load_with_dependencies(file_name: str) -> str:
        sql = files[file_name].read_text()
        for dependency, alias in _USES_PATTERN.findall(sql):
            if (alias or dependency) not in ctes:
                ctes[alias or dependency] = load_with_dependencies(dependency)
        return sql

    main_query = load_with_dependencies(name)
    clauses = [
        f"{alias} AS (\n{sql})" for alias, sql in {**ctes, "result": main_query}.items()
    ]
    return f"WITH {',\n'.join(clauses)}\nSELECT * FROM result"
