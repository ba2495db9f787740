"""The shared case filter: filing-date bounds, courts and case-type codes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

DateLike = dt.date | str | None


def as_date(value: DateLike) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def distinct_list(values: Iterable | None) -> tuple:
    """Drop repeats but keep first-seen order; ``None`` becomes ``()``."""
    if values is None:
        return ()
    if isinstance(values, (str, int)):
        values = [values]
    seen: dict = {}
    for v in values:
        seen.setdefault(v, None)
    return tuple(seen)


@dataclass(frozen=True)
class Selection:
    """An immutable slice of cases.

    ``start``/``end`` are inclusive filing dates; an empty ``courts`` or
    ``codes`` means no filter on that part.
    """

    start: dt.date | None = None
    end: dt.date | None = None
    courts: tuple[str, ...] = ()
    codes: tuple[int, ...] = ()

    @classmethod
    def of(cls, start: DateLike = None, end: DateLike = None,
           courts: Iterable[str] | None = None,
           codes: Iterable[int] | None = None) -> "Selection":
        return cls(as_date(start), as_date(end), distinct_list(courts),
                   tuple(int(c) for c in distinct_list(codes)))

    @property
    def has_dates(self) -> bool:
        return self.start is not None or self.end is not None

    def replace(self, **changes) -> "Selection":
        fields = {"start": self.start, "end": self.end,
                  "courts": self.courts, "codes": self.codes}
        fields.update(changes)
        return Selection.of(**fields)
