import pytest


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Disable broadcast lookups to force the join strategy used for large tables."""
    monkeypatch.setattr("roomtide.operators.balanced.BROADCAST_ROWS", -1)
