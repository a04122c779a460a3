"""Storage and export jobs: snapshots, CSV and JSON exports, reports from a
stored snapshot and the insert-if-absent candidate merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polltally.operators import report, standing, tally
from polltally.operators.changes import vote_changes
from polltally.operators.keys import unified_keys
from polltally.operators.ranking import competition_rank
from polltally.operators.release import RELEASE, anonymous_votes
from polltally.plans.loads import write_reports
from polltally.session import new_run_dir
from polltally.sources import exports
from polltally.sources.snapshot import SnapshotStore, read_stored_tables
from polltally.sources.tables import read_candidates, read_votes

TALLY_SCHEMA = T.StructType([
    T.StructField("c", T.LongType()),
    T.StructField("name", T.StringType()),
])


DETAIL_QUERY = """
SELECT k.c, d.name AS fund, v.name, v.twitter_id, v.comment, v.tweet_at
FROM votes v JOIN candidates d ON v.ticker = d.ticker
JOIN (SELECT ticker, count(*) AS c FROM votes GROUP BY ticker) k ON v.ticker = k.ticker
ORDER BY k.c DESC, v.ticker, v.tweet_at, v.id
"""


def _store(spark: SparkSession, data_dir: str, path: str | None) -> SnapshotStore:
    """The store at ``path``, or a new one that holds the folder's tables."""
    if path:
        return SnapshotStore(spark, path)
    store = SnapshotStore(spark, new_run_dir(spark, "store"))
    store.write(read_votes(spark, data_dir), read_candidates(spark, data_dir))
    return store


def snapshot_write(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Store the given votes and candidates as a new snapshot; returns the
    stored votes as read back."""
    store = SnapshotStore(spark, store or new_run_dir(spark, "store"))
    snapshot_id = store.write(read_votes(spark, data_dir), read_candidates(spark, data_dir))
    return store.read(snapshot_id)[0]


def merge_candidates(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Insert keys that the store's dimension lacks (first-seen labels), keep
    every stored label, and put the merged dimension in place of the old one
    beside the unchanged votes. Returns (ticker, name, is_new)."""
    stored = _store(spark, data_dir, store)
    merged = tally.merge_candidates(*stored.read())
    stored.replace_candidates(merged)
    return merged


def unify_vote_keys(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Give all spellings of a fund code one key in the stored votes, with the
    first-seen candidates of the repaired votes. Returns (id, ticker, new_ticker)."""
    stored = _store(spark, data_dir, store)
    repaired = unified_keys(stored.read()[0])
    stored.write(repaired.withColumn("ticker", F.col("new_ticker")), tally.first_seen_candidates)
    return repaired.select("id", "ticker", "new_ticker")


def import_vote_exports(spark: SparkSession, exported: list[str], store: str | None = None) -> DataFrame:
    """Rebuild the stored tables from exported vote files; returns the
    leaderboard (r, c, ticker, name) of all keys.

    Equal records count once. Differing records with one id fail the import
    before anything is stored."""
    votes = exports.read_votes_csv(spark, exported).distinct()
    clash = votes.groupBy("id").count().where("count > 1").select("id").limit(5).collect()
    if clash:
        raise ValueError(f"exports hold different votes with one id, such as {[r.id for r in clash]}")
    stored = SnapshotStore(spark, store or new_run_dir(spark, "store"))
    stored.write(votes, tally.first_seen_candidates)
    return competition_rank(tally.labelled_counts(*stored.read()), "c", "r").select("r", "c", "ticker", "name")


def sql_to_csv(spark: SparkSession, data_dir: str, store: str | None = None, statement: str = DETAIL_QUERY,
               out: str | None = None, single_file: bool = False) -> DataFrame:
    """Run a SELECT statement on the stored tables and save it as CSV; returns
    what was written. The default lists all votes with the standing of their
    candidates. ``single_file`` suits results of spreadsheet size."""
    out = out or new_run_dir(spark, "query-csv")
    schema = exports.query_to_csv(_store(spark, data_dir, store), statement, out, single_file)
    return exports.read_csv(spark, out, schema)


def snapshot_changes(spark: SparkSession, store: str, old: str | None = None, new: str | None = None) -> DataFrame:
    """Votes added, removed or changed between two snapshots of a store, by
    default the last two."""
    stored = SnapshotStore(spark, store)
    if not (old and new):
        known = stored.snapshot_ids()
        if len(known) < 2:
            raise ValueError(f"{store} holds {len(known)} snapshots; name two to compare")
        old, new = old or known[-2], new or known[-1]
    return vote_changes(stored.read(old)[0], stored.read(new)[0])


def year_comparison(spark: SparkSession, store: str, last_store: str) -> DataFrame:
    """Ranks and votes of all keys in this year's and last year's stored polls."""
    return standing.year_comparison(SnapshotStore(spark, store).read()[0], SnapshotStore(spark, last_store).read()[0])


def anonymous_release(spark: SparkSession, data_dir: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Write all votes as CSV without showing who cast them; returns the release
    read back."""
    out = out or new_run_dir(spark, "release")
    exports.write_csv(anonymous_votes(read_votes(spark, data_dir), secret), out)
    return exports.read_csv(spark, out, RELEASE)


def report_from_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Reopen stored votes and candidates, of a store or of a folder that holds
    both tables, write the ranking and detail datasets, return the ranking."""
    votes, candidates = SnapshotStore(spark, store).read() if store else read_stored_tables(spark, data_dir)
    write_reports(votes, candidates, new_run_dir(spark, "report"))
    return report.ranking(votes, candidates)


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ranking and detail rows as JSON Lines; returns the detail rows
    read back with their schema."""
    votes, candidates = read_votes(spark, data_dir), read_candidates(spark, data_dir)
    out = new_run_dir(spark, "json")
    exports.write_json(report.ranking(votes, candidates), f"{out}/ranking")
    exports.write_json(report.detail_report(votes, candidates), f"{out}/detail")
    return spark.read.schema(exports.DETAIL_SCHEMA).json(f"{out}/detail")


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vote table as CSV; returns it read back."""
    out = new_run_dir(spark, "csv")
    exports.write_csv(read_votes(spark, data_dir), out)
    return exports.read_votes_csv(spark, out)


def csv_bom_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vote table as CSV with a byte-order mark; returns it read back."""
    out = new_run_dir(spark, "csv-bom")
    exports.write_csv(read_votes(spark, data_dir), out, byte_order_mark=True)
    return exports.read_votes_csv(spark, out)


def tally_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad hoc export: vote counts by label, most first, as one CSV file
    with a header; returns the file read back in file order."""
    out = new_run_dir(spark, "tally-csv")
    tally_rows = report.tally_by_name(read_votes(spark, data_dir), read_candidates(spark, data_dir))
    exports.write_csv(tally_rows, out, single_file=True)
    return exports.read_csv(spark, out, TALLY_SCHEMA)


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ranking sheet and one folder per candidate section (with
    printed headings and decoded comments); returns the written detail rows."""
    out = new_run_dir(spark, "report")
    write_reports(read_votes(spark, data_dir), read_candidates(spark, data_dir), out)
    return exports.read_report_sections(spark, out)


def report_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking with its printed headings (rank, votes, fund name)."""
    ranking = report.ranking(read_votes(spark, data_dir), read_candidates(spark, data_dir))
    return exports.with_headings(ranking, exports.RANKING_HEADINGS)
