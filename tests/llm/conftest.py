import pytest


@pytest.fixture(autouse=True)
def workers_without_the_library(request, monkeypatch):
    """Prevent Python workers from importing from the working directory, to match executors on a cluster."""
    if "spark" in request.fixturenames:
        monkeypatch.setitem(
            request.getfixturevalue("spark").sparkContext.environment,
            "PYTHONSAFEPATH",
            "1",
        )
