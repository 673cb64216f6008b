"""Objects that outlive a task in a Python worker process."""

import sys
from collections.abc import Callable
from types import ModuleType
from typing import TypeVar

Kept = TypeVar("Kept")


def kept(name: str, make: Callable[[], Kept]) -> Kept:
    """``make()``, called once per worker process for each ``name``.

    Functions that travel with a job bring fresh module globals to every task,
    so what later tasks can use again is kept in a module of its own.
    """
    store = vars(sys.modules.setdefault("_tessera_worker", ModuleType("_tessera_worker")))
    if name not in store:
        store[name] = make()
    return store[name]
