"""Structured Streaming jobs: votes from arriving post captures, a live
leaderboard, and a listing load that follows page fetches as they come.

Progress lives in each query's checkpoint folder, so a stopped job resumes
from the first unprocessed file without loss or repeats. Run them with a
processing-time trigger to follow a source, or with ``availableNow`` to
catch up and stop (the incremental load).
"""
