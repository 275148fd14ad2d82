"""Funnel steps: an event name plus an optional condition.

A condition is either a boolean ``Column`` or one boolean SQL expression
over the event columns (``"get_json_object(params, '$.category') = 'neon'"``).
It is never pasted into a query text; Spark parses it as an expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Step:
    """One funnel step.

    ``name`` is the exact event name; ``where`` an optional condition;
    ``label`` the output column name, defaulting to the event name.
    """

    name: str
    where: Column | str | None = None
    label: str | None = None

    @property
    def column(self) -> str:
        return self.label or self.name

    def condition(self) -> Column:
        """The step's own condition, TRUE when it has none."""
        if self.where is None or (isinstance(self.where, str) and not self.where.strip()):
            return F.lit(True)
        if isinstance(self.where, str):
            return F.expr(self.where)
        return self.where

    def matches(self, name_col: Column | None = None) -> Column:
        """TRUE for rows of this step: the name matches and the condition holds.

        The condition only runs on rows of the step's name, so a predicate
        written for one event never sees another event's rows.  A NULL
        condition result counts as not matching.
        """
        name_col = F.col("event_name") if name_col is None else name_col
        return F.coalesce(
            F.when(name_col == F.lit(self.name), self.condition()), F.lit(False))


def as_steps(steps: Sequence[Step | str | tuple]) -> list[Step]:
    """Normalise step specs and validate them.

    Accepts ``Step`` objects, bare names, or ``(name, where)`` pairs where an
    empty ``where`` means no condition.  Rejects an empty list and repeated
    labels, since step columns are named by label.
    """
    if isinstance(steps, str):
        raise TypeError("steps must be a list of steps, not one text")
    out: list[Step] = []
    for s in steps:
        if isinstance(s, Step):
            out.append(s)
        elif isinstance(s, str):
            out.append(Step(s))
        else:
            name, where = s[0], (s[1] if len(s) > 1 else None)
            label = s[2] if len(s) > 2 else None
            out.append(Step(name, where or None, label))
    if not out:
        raise ValueError("a funnel needs at least one step")
    labels = [s.column for s in out]
    if len(set(labels)) != len(labels):
        raise ValueError(f"repeated step labels: {labels}")
    return out


def json_field_equals(column: str, field: str, value: str) -> Column:
    """TRUE when ``column`` holds a JSON object whose top-level string
    ``field`` equals ``value`` exactly; NULL or unparsable text gives FALSE."""
    got = F.get_json_object(F.col(column), f"$.{field}")
    return F.coalesce(got == F.lit(value), F.lit(False))
