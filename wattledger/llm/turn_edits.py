"""Define the grammar of valid conversation role sequences, and the edit scripts that make a turn conform to it."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array_position, left, lit, zeroifnull

from wattledger.llm.least_paths import NO_ARC_COST, LayeredGraphs

END = None
FAULTS = (None, "truncated", "blank", "duplicate")


@dataclass(frozen=True)
class Grammar:
    """The valid starting roles, the transitions from each role (including `END`), and the roles an edit may assign.

    Roles are matched by their first letter. An empty conversation is always valid.
    """

    openers: Sequence[str]
    followers: Mapping[str, Sequence[str | None]]
    assignable: Sequence[str]


CHAT = Grammar(
    openers=("system", "user"),
    followers={"system": ("user",), "user": ("assistant",), "assistant": ("user", END)},
    assignable=("user", "assistant"),
)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation. Keeping a turn is free; `truncated` is added when a truncated turn is retained."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Edit(NamedTuple):
    """A single edit operation and the `role` it assigns, if any."""

    edit: str
    role: str | None
    cost: int


type Script = tuple[Edit, ...]


def _format_edit_codes(script: Script) -> str:
    return "".join(step.edit[0].upper() for step in script)


class EditScriptTable:
    """Lookup table of the lowest-cost edit script per turn kind and state pair. A state is the next expected role.

    A script contains the insertions before a turn, the turn's own edit and, for the last turn, the
    insertions after it. Before the last turn, the scripts' edit codes are prefix-free, so comparing the
    edit codes of whole conversations is equivalent to comparing them script by script.
    """

    def __init__(self, grammar: Grammar, costs: EditCosts):
        self.grammar, self.costs = grammar, costs
        self.states = [*grammar.followers, END]
        self.initials = [role[0] for role in grammar.followers]
        kinds = product([None, *self.initials], FAULTS, (False, True))
        self.scripts = [
            self._best_script(*kind, start, stop)
            for kind in kinds
            for start, stop in product(self.states, repeat=2)
        ]

    def kind(self, role: Column, fault: Column, is_last: Column) -> Column:
        """Encode a turn's role, fault and last-turn flag, which determine its edits, as one integer."""
        role_index = array_position(lit(self.initials), left(role, lit(1)))
        fault_index = zeroifnull(array_position(lit(list(FAULTS[1:])), fault))
        return (
            (role_index * len(FAULTS) + fault_index) * 2 + is_last.cast("int")
        ).cast("int")

    def script_number(self, kind: Column, start: Column, stop: Column) -> Column:
        """Return the index into `scripts` for a turn kind and a transition from state `start` to `stop`."""
        return (kind * len(self.states) + start) * len(self.states) + stop

    def graphs(self) -> LayeredGraphs:
        """Model conversations as graphs with one layer per turn, labeling arcs by the sort rank of their edit codes."""
        edit_codes = sorted({_format_edit_codes(script) for script in self.scripts})
        costs = [
            sum(step.cost for step in script) if script else NO_ARC_COST
            for script in self.scripts
        ]
        labels = [
            edit_codes.index(_format_edit_codes(script)) for script in self.scripts
        ]
        arcs = (
            np.array([costs, labels])
            .reshape(2, -1, len(self.states), len(self.states))
            .swapaxes(0, 1)
        )
        start_states = [
            self.states.index(state) for state in (*self.grammar.openers, END)
        ]
        return LayeredGraphs(arcs, start_states, self.states.index(END))

    def _best_script(
        self,
        role_initial: str | None,
        fault: str | None,
        is_last: bool,
        start: str | None,
        stop: str | None,
    ) -> Script:
        scripts = (
            (*inserts_before, turn_edit, *inserts_after)
            for inserts_before, expected_role in self._insertions(
                start, len(self.states)
            )
            for turn_edit, next_state in self._own_edits(
                expected_role, role_initial, fault
            )
            for inserts_after, end_state in self._insertions(
                next_state, len(self.states) if is_last else 0
            )
            if end_state == stop
        )
        return min(
            scripts,
            key=lambda script: (
                sum(step.cost for step in script),
                _format_edit_codes(script),
            ),
            default=(),
        )

    def _insertions(
        self, expected_role: str | None, max_inserts: int
    ) -> Iterator[tuple[Script, str | None]]:
        yield (), expected_role
        if max_inserts and expected_role in self.grammar.assignable:
            for next_state in self.grammar.followers[expected_role]:
                for remaining_inserts, end_state in self._insertions(
                    next_state, max_inserts - 1
                ):
                    yield (
                        Edit("insert", expected_role, self.costs.insert),
                        *remaining_inserts,
                    ), end_state

    def _own_edits(
        self, expected_role: str | None, role_initial: str | None, fault: str | None
    ) -> Iterator[tuple[Edit, str | None]]:
        yield Edit("delete", None, self.costs.delete), expected_role
        if expected_role is END or fault in ("blank", "duplicate"):
            return
        penalty = self.costs.truncated if fault else 0
        for next_state in self.grammar.followers[expected_role]:
            if expected_role[0] == role_initial:
                yield Edit("keep", None, penalty), next_state
            elif expected_role in self.grammar.assignable:
                yield Edit(
                    "rerole", expected_role, self.costs.rerole + penalty
                ), next_state
