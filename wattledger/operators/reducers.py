"""User-defined Python reducers for grouped data, and the sorted value sequences they receive."""

import heapq
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, chain, repeat, starmap
from operator import add
from typing import Any


class GroupValues(Sequence):
    """A group's non-null values in ascending order, run-length encoded as distinct values and counts.

    If some values are omitted, `ends` gives the cumulative count in the full group at each distinct value.
    """

    def __init__(
        self,
        distinct: Sequence,
        counts: Sequence[int],
        ends: Sequence[int] | None = None,
    ):
        self._distinct = distinct
        self._counts = counts
        self._ends = ends or list(accumulate(counts))

    def __len__(self) -> int:
        return self._ends[-1]

    def __getitem__(self, index: int | slice):
        position = range(len(self))[index]
        if isinstance(position, range):
            return [self[i] for i in position]
        run_index = bisect_right(self._ends, position)
        return self._from_end(run_index, self._ends[run_index] - position)

    def __iter__(self) -> Iterator:
        return chain.from_iterable(starmap(repeat, self.counted()))

    def counted(self) -> Iterator[tuple[Any, int]]:
        """Iterate over `(value, count)` pairs. Raises `LookupError` if any values were omitted."""
        if sum(self._counts) < len(self):
            raise LookupError("undeclared_value")
        return self._held()

    def most_common(self, n: int) -> list[tuple[Any, int]]:
        """Return the `n` most frequent values with their counts, breaking ties by smallest value."""
        return heapq.nsmallest(n, self._held(), key=lambda pair: -pair[1])

    def _held(self) -> Iterator[tuple[Any, int]]:
        return zip(self._distinct, self._counts)

    def _from_end(self, run_index: int, offset: int) -> Any:
        if offset > self._counts[run_index]:
            raise LookupError("undeclared_value")
        return self._distinct[run_index]


class PagedValues(GroupValues):
    """A skewed group's values, backed by stored pages and their counts. Only one page is cached at a time."""

    def __init__(
        self,
        pages: Sequence,
        counts: Sequence[int],
        read_page: Callable[[Any], GroupValues],
    ):
        super().__init__(pages, counts)
        self._read = lru_cache(maxsize=1)(read_page)

    def _held(self) -> Iterator[tuple[Any, int]]:
        return chain.from_iterable(
            self._read(page).counted() for page in self._distinct
        )

    def _from_end(self, run_index: int, offset: int) -> Any:
        return self._read(self._distinct[run_index])[-offset]


@dataclass(frozen=True)
class Reducer:
    """A Python aggregate function over `GroupValues`. `returns` defaults to the input column's type.

    Setting `quantiles` or `commonest` declares that the function reads only the minimum, the maximum, the values
    on either side of those quantiles, and the top `commonest` values by frequency. Spark then selects just those
    from a skewed group. If neither is set, a skewed group is passed as `PagedValues`, which loads pages on demand.
    """

    function: Callable[[GroupValues], Any]
    returns: str | None = None
    quantiles: Sequence[float] = ()
    commonest: int = 0


@dataclass(frozen=True)
class Fold:
    """An aggregate over all of a group's values that uses partial aggregation to split skewed groups across tasks.

    `summarise` computes a partial aggregate for a contiguous chunk of the sorted values. `merge` combines
    adjacent partial aggregates, so it must be associative but need not be commutative. `finish` converts the
    merged aggregate to the final result. If several chunks fail, the first error in sort order is reported.
    """

    summarise: Callable[[GroupValues], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any] = lambda summary: summary
    returns: str | None = None

    def function(self, values: GroupValues) -> Any:
        return self.finish(self.summarise(values))


def _only(values: GroupValues) -> Any:
    if values[0] != values[-1]:
        raise ValueError("not_unique")
    return values[0]


def _unique_mode(values: GroupValues) -> Any:
    (mode, count), *others = values.most_common(2)
    if others and others[0][1] == count:
        raise ValueError("tied")
    return mode


MIN = Reducer(lambda values: values[0], quantiles=[0])
MAX = Reducer(lambda values: values[-1], quantiles=[1])
ONLY_VALUE = Reducer(_only, quantiles=[0, 1])
UNIQUE_MODE = Reducer(_unique_mode, commonest=2)
SUM = Fold(lambda values: sum(value * count for value, count in values.counted()), add)


def as_reducer(rule: Reducer | Fold | Callable[[GroupValues], Any]) -> Reducer | Fold:
    """Wrap a plain callable. Built-in `min`, `max` and `sum` map to reducers that avoid loading the whole group."""
    if isinstance(rule, Reducer | Fold):
        return rule
    return next(
        (
            reducer
            for builtin, reducer in ((min, MIN), (max, MAX), (sum, SUM))
            if rule is builtin
        ),
        Reducer(rule),
    )
