import pytest

from calima.llm import rows


@pytest.fixture(scope="session")
def corpus_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture
def no_broadcast(monkeypatch, many_partitions) -> None:
    """Disable broadcast joins to exercise the shuffle joins used for a large corpus."""
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", -1)
