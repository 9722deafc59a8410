"""What Python workers share between the tasks they run."""

from __future__ import annotations

import sys


def worker_cache(name: str) -> dict:
    """A dictionary that lives as long as the Python worker process.

    Functions may reach workers by value, with fresh module globals for every
    task; what is costly to build is kept on the interpreter instead.
    """
    return vars(sys).setdefault("_lakeforge_worker_cache", {}).setdefault(name, {})
