"""Column expressions that return null for invalid input, regardless of ANSI mode."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, transform

type ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)` without inlining an expensive `expr` at every reference.

    Repeated inlining in one projection can also make the generated method too large for the JVM to compile.
    """
    return get(transform(array(expr), lambda x: func(x)), 0)


def named(**columns: Column | str) -> list[Column]:
    """Alias each expression to its keyword name. Strings are parsed as SQL expressions."""
    return [
        (
            F.expr(f"{column} AS `{name}`")
            if isinstance(column, str)
            else column.alias(name)
        )
        for name, column in columns.items()
    ]
