"""Registry of jobs by name, and the reference SQL that defines their expected output.

A job's `.sql` file is stored next to its code and runs on DuckDB, with the raw tables registered as
views. It can reference other `.sql` files by name and apply the `SQL_MACROS` below to a column.
"""

import importlib
import pkgutil
import re
from functools import cache
from pathlib import Path

from wattledger.jobs import Job
from wattledger.schema import TableSpec

_TRIM_SQL = r"nullif(nullif(nullif(regexp_replace(@, '^[\s\v]+|[\s\v]+$', '', 'g'), ''), '.'), 'nan')"
SQL_MACROS = {
    "trimmed": _TRIM_SQL,
    "as_code": f"upper({_TRIM_SQL})",
    "tidy": rf"lower(regexp_replace({_TRIM_SQL}, '[\s\v]+', ' ', 'g'))",
    "clean_id": rf"regexp_replace({_TRIM_SQL}, '^0+(\d+)$', '\1')",
    "as_number": r"try_cast(regexp_extract(@, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+))[\s\v]*$', 1) AS DOUBLE)",
    "finite": "CASE WHEN isfinite(@) THEN @ END",
    # DuckDB has no NFKD normalization; this matches NFKD for accents and the no-break space.
    "folded": r"""coalesce(trim(regexp_replace(lower(regexp_replace(strip_accents(replace(@, chr(160), ' ')),
        '[^\x00-\x7f]|[$?={}]', '', 'g')), '[\s\v]+', ' ', 'g')), '')""",
}
_ROOT = Path(__file__).parent


@cache
def all_jobs() -> dict[str, Job]:
    """Return every job that declares an output table, keyed by table name."""
    jobs = {}
    for package in ("plans", "streaming"):
        for module in pkgutil.walk_packages(
            [str(_ROOT / package)], f"{__package__}.{package}."
        ):
            members = vars(importlib.import_module(module.name)).values()
            module_jobs = (
                member
                for member in members
                if isinstance(getattr(member, "table", None), TableSpec)
            )
            jobs |= {job.table.name: job for job in module_jobs}
    return dict(sorted(jobs.items()))


@cache
def _load_sql_files() -> dict[str, str]:
    return {path.stem: path.read_text() for path in sorted(_ROOT.rglob("*.sql"))}


def has_sql(name: str) -> bool:
    return name in _load_sql_files()


def expected_sql(name: str) -> str:
    """Return a job's reference SQL as one DuckDB statement, with dependencies as CTEs and macros expanded."""
    sql_by_name, ctes = _load_sql_files(), {}

    def add_cte(query_name: str) -> None:
        for dependency in re.findall(
            r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[query_name]
        ):
            if dependency in sql_by_name and dependency not in ctes:
                add_cte(dependency)
        ctes[query_name] = f"{query_name} AS MATERIALIZED (\n{sql_by_name[query_name]})"

    add_cte(name)
    statement = f"WITH {', '.join(ctes.values())}\nSELECT * FROM {name}"
    return re.sub(
        rf"\b({'|'.join(SQL_MACROS)})\(([\w.]+)\)",
        lambda match: SQL_MACROS[match[1]].replace("@", match[2]),
        statement,
    )
