"""One state per Python worker, such as a parsed vocabulary."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa


_state: dict[tuple, Any] = {}


def worker_state(make: Callable[..., Any], *args: Any) -> Any:
    """`make(*args)`, kept in this Python worker until another state is asked for.

    Spark uses its workers again for later stages, so tables of an earlier stage
    must not stay beside those of the next one.
    """
    if (make, args) not in _state:
        _state.clear()
        pa.default_memory_pool().release_unused()
        _state[make, args] = make(*args)
    return _state[make, args]
