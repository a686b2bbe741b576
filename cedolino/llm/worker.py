"""What a Python worker keeps in memory from task to task."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[Hashable, Any] = {}


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` made for ``key``, made once for tasks in a row that ask for it.

    Only the latest is kept: a worker serves one stage after another, and would
    otherwise gather the word tables of them all.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]
