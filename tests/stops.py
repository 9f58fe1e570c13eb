"""Fault injection helpers that simulate a job crashing at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopped_at(
    owner: object, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure just before (or just ``after``) the given call to ``method`` and assert the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedFailure("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, inject_failure)
        yield
