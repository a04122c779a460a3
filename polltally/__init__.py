"""polltally: a Spark engine for polls held through social posts.

It reads fetched listing pages or captured post records, extracts each
author's choice and reason, stores a vote table and a candidate dimension,
ranks candidates with ties and exports leaderboards and per-candidate
reports. Every step is a DataFrame transformation that Spark plans and
distributes; only HTML tokenising runs in Python workers.

Layout:

* ``schemas``    fixed schemas of every stored table
* ``session``    session settings and the shared work folder
* ``sources``    readers and writers (tables, snapshots, CSV, JSON, reports)
* ``functions``  column expressions (line splitting, choice, comment, keys)
* ``operators``  DataFrame operators (counts, ranks, joins, pages, sketches)
* ``plans``      named jobs that read a data folder and return a DataFrame
* ``streaming``  Structured Streaming versions of the load and leaderboard

``python -m polltally <job> <data_dir>`` runs a named job from a shell.
"""

__version__ = "0.1.0"
