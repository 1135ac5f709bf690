from __future__ import annotations

import pytest


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request) -> None:
    if request.param == "shuffled":
        request.getfixturevalue("as_if_huge")
