"""Fault injection helpers that simulate a cluster failure between a job's writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from kennelworks.warehouse import Warehouse


class SimulatedCrashError(RuntimeError):
    pass


@contextmanager
def stopped_after(table: str, writes: int = 1) -> Iterator[None]:
    """Inject a crash right after the given number of writes to `table` and assert that the enclosed job fails."""
    write_counter = count(1)

    def inject_crash(write: Callable) -> Callable:
        def wrapper(warehouse: Warehouse, name: str, *args, **kwargs):
            result = write(warehouse, name, *args, **kwargs)
            if name == table and next(write_counter) == writes:
                raise SimulatedCrashError("stopped for the test")
            return result

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for method in ("replace", "append", "upsert"):
            patch.setattr(Warehouse, method, inject_crash(getattr(Warehouse, method)))
        with pytest.raises(
            (SimulatedCrashError, StreamingQueryException), match="stopped for the test"
        ):
            yield
