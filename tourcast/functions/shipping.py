"""Shipping task-side Python code to executors.

Functions that run inside Spark tasks (page parsers, similarity scorers)
live in modules registered here, so they are serialised by value with the
job and executors need no copy of this package installed.
"""

from __future__ import annotations

import sys
import types

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def worker_memo(name: str, make):
    """An object that one Python worker keeps from task to task; ``make()`` builds it.

    Functions shipped by value get fresh globals with each task, so a module global
    would start empty every time.  Only the object asked for last is kept, so a long
    session with many jobs holds one at a time.
    """
    store = sys.modules.setdefault("tourcast_worker_memo", types.ModuleType("tourcast_worker_memo"))
    if getattr(store, "name", None) != name:
        store.held = None
        store.held, store.name = make(), name
    return store.held


ship_by_value(__name__)
