"""The command-line runner finds jobs by name."""

from __future__ import annotations

import pytest

from polltally.__main__ import find_job
from polltally.plans import leaderboard, streams


def test_find_job():
    assert find_job("ranking") is leaderboard.ranking
    assert find_job("streaming_votes_ranking") is streams.streaming_votes_ranking
    with pytest.raises(SystemExit):
        find_job("no_such_job")
