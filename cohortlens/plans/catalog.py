"""Finds jobs by name, for the command-line runner and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable


def jobs() -> dict[str, Callable]:
    """Every public function of the job modules that takes a session and a data folder."""
    from cohortlens.plans import cohort, modeling, notes, outcomes, pipeline, scoring

    found = {}
    for module in (cohort, notes, modeling, scoring, outcomes, pipeline):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            own = function.__module__ == module.__name__ and not name.startswith(("_", "ensure_"))
            if own and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"] \
                    and function.__annotations__.get("return") == "DataFrame" and function.__code__.co_argcount - len(
                        function.__defaults__ or ()) == 2:
                found[name] = function
    return found
