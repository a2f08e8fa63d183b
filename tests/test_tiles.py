"""Tests that tiled scoring, which avoids shuffling query-document pairs, matches the reference SQL."""

from __future__ import annotations

import pytest
from lexlake.jobs import ranking
from lexlake.search import scoring, tiles
from tests.support import assert_same_rows, run_sql, get_reference_sql
from tests.test_search_scaling import spy_on_return_values


@pytest.fixture
def tiled(monkeypatch):
    """Force deferred scoring where possible and small tiles. Return the captured ``best_of_tiles`` results."""
    monkeypatch.setattr(scoring, "MAX_JOINED_PAIRS", 0)
    monkeypatch.setattr(scoring, "LOOKUP_COST", 0)
    monkeypatch.setattr(tiles, "TILE_ROWS", 1500)
    return spy_on_return_values(scoring, "best_of_tiles", monkeypatch)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_tiled_snapshot_search_matches_reference_sql(large, tiled, tables, request):
    job = ranking.snapshot_search
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        job(large, data_dir).collect(), run_sql(get_reference_sql(job), data_dir)[1]
    )
    assert tiled


def test_tiled_more_like_this_matches_reference_sql(large, tiled, sample_dir):
    job = ranking.more_like_this
    assert_same_rows(
        job(large, sample_dir).collect(), run_sql(get_reference_sql(job), sample_dir)[1]
    )
    assert tiled
