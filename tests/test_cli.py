import pytest

from cropstar.__main__ import resolve
from cropstar.plans import dashboard, loading


def test_resolve_jobs():
    assert resolve("dashboard.top_crops") is dashboard.top_crops_job
    assert resolve("loading.load_star") is loading.load_star_job
    with pytest.raises(SystemExit):
        resolve("dashboard.no_such_question")
    with pytest.raises(SystemExit):
        resolve("top_crops")
