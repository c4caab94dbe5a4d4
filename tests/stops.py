"""Inject a fault at a chosen point in the code under test to simulate a node failure."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopping(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Raise instead of running the method's nth call; assert the block fails with that error."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, fail_on_nth_call)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
