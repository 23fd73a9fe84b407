import pytest

from tableshift.llm import pair_blocks


@pytest.fixture(params=["broadcast", "shuffle"])
def joins(request, monkeypatch):
    """Once with small tables sent to all tasks, once with only large groups sent."""
    if request.param == "shuffle":
        monkeypatch.setattr(pair_blocks, "SENT_ROWS", 0)
        monkeypatch.setattr(pair_blocks, "LARGE_GROUPS", 20)
