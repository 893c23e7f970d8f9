"""Fault injection for simulating a crash at a chosen point in a load."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class InjectedFailure(Exception):
    """The made-up failure."""


@contextmanager
def stopping_at(
    target_class: type, method_name: str, call_no: int = 1
) -> Iterator[None]:
    """Patch a method so call ``call_no`` (1-based) raises ``InjectedFailure`` without running."""
    original = getattr(target_class, method_name)
    call_counter = count(1)

    def fail_or_delegate(*args, **kwargs):
        if next(call_counter) == call_no:
            raise InjectedFailure
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target_class, method_name, fail_or_delegate)
        yield
