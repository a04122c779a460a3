"""Shared beginnings of conversations, as a trie with totals for each subtree.

Conversations that start with the same turns share a path from the root, so a
model has to read these turns once only. A node is known by a digest of all
turns down to it; the trie is a table of nodes and is never in one place.

Totals of subtrees are found by time-forward processing. Nodes are sorted from
the deepest level up; each takes the totals that its children have sent to it
from a priority queue and sends its own to its parent. A queue holds a bounded
number of messages and spills the others to a scratch file of its task. Shards
are ranges of conversations in the order of their first turns, so most subtrees
lie within one. The totals of their topmost nodes then go to the nodes above,
which are dealt out to wider shards in the same way, until the root is reached.

Below a node with a single conversation nothing is shared: such paths have one
leaf and save nothing, so they send one message and take no other part.
"""

from __future__ import annotations

import hashlib
import heapq
import struct
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polltally.operators.sequence import number_rows, running_total
from polltally.session import new_run_dir

#: Turns whose digests are combined in one step.
STRETCH = 1024
#: Turns that define the order of conversations for the shards.
LEADING = 8
#: Turns in a shard, and how much wider those of the next step are.
SHARD_TURNS, WIDER = 20_000, 1000
#: Messages that a queue holds in memory.
HELD = 500_000
#: Ids are joined in ranges of 2 to the power of this.
_ID_BITS = 16


def number_turns(turns: DataFrame, order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(``conv_id``, ``depth`` from 1, ``a`` and ``b``, ``words``) of every turn.

    ``a`` and ``b`` are digests of role and text, of which null counts as empty;
    ``words`` are the words of the text. A null ``order`` comes first. Turns with
    the same one stand in the order of their digests. Rows without a
    conversation are left out.
    """
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    narrow = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col(order).alias("order"), F.xxhash64(*filled).alias("a"),
        F.xxhash64(F.lit(1), *reversed(filled)).alias("b"),
        F.regexp_count(filled[1], F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"))
    folder = new_run_dir(turns.sparkSession, "turns")
    number_rows(narrow, ["conv_id"], [F.asc_nulls_first("order"), "a", "b"], "depth").drop("order").write.parquet(folder)
    return turns.sparkSession.read.parquet(folder)


class MessageQueue:
    """Messages (key, values) in the order of their keys. Those that do not fit
    in memory lie in sorted scratch files, which vanish with the task."""

    def __init__(self, held: int = HELD):
        self.held, self.messages, self.runs, self.row = held, [], [], struct.Struct("<5q")

    def push(self, *message: int) -> None:
        heapq.heappush(self.messages, message)
        if len(self.messages) > self.held:
            file = tempfile.TemporaryFile()
            file.writelines(self.row.pack(*m) for m in sorted(self.messages))
            file.seek(0)
            self.messages = []
            self._next(file)

    def _next(self, file) -> None:
        if row := file.read(self.row.size):
            heapq.heappush(self.runs, (self.row.unpack(row), id(file), file))

    def take(self, *key: int) -> Iterator[tuple[int, ...]]:
        """All messages with this key; it must come in ascending order."""
        while self.messages and self.messages[0][:len(key)] == key:
            yield heapq.heappop(self.messages)[len(key):]
        while self.runs and self.runs[0][0][:len(key)] == key:
            message, _, file = heapq.heappop(self.runs)
            self._next(file)
            yield message[len(key):]


def _pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of nodes that come shard by shard, the deepest first."""
    queue = MessageQueue()
    for batch in batches:
        totals: list[tuple[int, int]] = []
        columns = (batch[c].to_pylist() for c in ("depth", "x", "y", "px", "py", "leaves", "saved", "within"))
        for depth, x, y, px, py, leaves, saved, within in zip(*columns, strict=True):
            for more_leaves, more_saved in queue.take(-depth, x, y):
                leaves += more_leaves
                saved += more_saved
            totals.append((leaves, saved))
            if within:
                queue.push(1 - depth, px, py, leaves, saved)
        if totals:
            leaves, saved = zip(*totals, strict=True)
            yield pa.RecordBatch.from_arrays([batch["x"], batch["y"], batch["px"], batch["py"], pa.array(leaves), pa.array(saved), batch["within"]],
                                             ["x", "y", "px", "py", "leaves", "saved", "within"])


def subtree_totals(nodes: DataFrame, places: int, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """(``x``, ``y``, ``leaves``, ``saved``) of every node, added up over its subtree.

    ``nodes``: key ``x``, ``y``; the parent's ``px``, ``py``; ``depth``; own ``leaves``
    and ``saved``; ``low`` and ``high``, the range of places below ``places`` that
    it covers; the parent's, ``plow`` and ``phigh``, null for the root.
    """
    spark = nodes.sparkSession
    folder = new_run_dir(spark, "subtrees")
    done, width, step = [], shard_turns, 0
    while True:
        shard = lambda c: F.floor(F.col(c) / width)
        inside = shard("low") == shard("high")
        # The last shard is wider than the table, so it holds all that is left.
        nodes = nodes.withColumn("within", F.coalesce(shard("plow") == shard("phigh"), F.lit(False)))
        dealt = nodes.where(inside).withColumn("shard", shard("low")).repartition("shard").sortWithinPartitions(
            "shard", F.desc("depth"), "x", "y").drop("shard")
        dealt.mapInArrow(_pass_up, "x bigint, y bigint, px bigint, py bigint, leaves bigint, saved bigint, within boolean"
                         ).write.parquet(f"{folder}/totals-{step}")
        totals = spark.read.parquet(f"{folder}/totals-{step}")
        done.append(totals.select("x", "y", "leaves", "saved"))
        if width > places:
            break
        sent = totals.where(~F.col("within")).groupBy(F.col("px").alias("x"), F.col("py").alias("y")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        nodes.where(~inside).join(sent, ["x", "y"], "left").withColumns({
            "leaves": F.col("leaves") + F.coalesce("more_leaves", F.lit(0)),
            "saved": F.col("saved") + F.coalesce("more_saved", F.lit(0))}).drop("more_leaves", "more_saved").write.parquet(f"{folder}/above-{step}")
        nodes = spark.read.parquet(f"{folder}/above-{step}")
        width, step = width * WIDER, step + 1
    for more in done[1:]:
        done[0] = done[0].unionByName(more)
    return done[0]


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's joined ids, read piece by piece."""
    key, digest = None, hashlib.sha256()
    done = lambda: {"x": key[0], "y": key[1], "ends_sha256": digest.hexdigest()}
    for batch in batches:
        rows = []
        for x, y, ids in zip(*(batch[c].to_pylist() for c in ("x", "y", "ids")), strict=True):
            if (x, y) == key:
                digest.update(b",")
            else:
                if key:
                    rows.append(done())
                key, digest = (x, y), hashlib.sha256()
            digest.update(ids.encode())
        if rows:
            yield pa.RecordBatch.from_pylist(rows)
    if key:
        yield pa.RecordBatch.from_pylist([done()])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns`` are numbered as by ``number_turns``. ``conversations`` adds those
    (``conv_id``) that may have no turns. Columns: ``conv_id``, the smallest
    conversation that starts this way; ``depth``, its number of turns;
    ``parent_conv_id``, null for the root; ``n_convs``; ``n_children``;
    ``n_leaves``, childless nodes in its subtree; ``saved_tokens``, words of the
    subtree that need not be read again, as each node's text serves all its
    conversations; ``ends_sha256``, a digest of the ascending ids of those that
    end here. Without conversations there are no nodes.
    """
    spark = turns.sparkSession
    folder = new_run_dir(spark, "trie")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # A beginning is the exclusive or of its turns' digests, each mixed with its
    # depth, so it is put together from stretches in any order.
    own = {"x": F.xxhash64("depth", "a", "b"), "y": F.xxhash64("b", "depth", "a")}
    rows = turns.select("conv_id", "depth", "words", *[v.alias(k) for k, v in own.items()],
                        F.floor((F.col("depth") - 1) / STRETCH).alias("stretch"))
    leading = [F.max(F.when(F.col("depth") == i, F.col("x"))).alias(f"lead{i}") for i in range(1, LEADING + 1)]
    parts = stored(rows.groupBy("conv_id", "stretch").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.count("*").alias("turns"), *leading), "stretches")
    whole = parts.groupBy("conv_id").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.sum("turns").alias("turns"),
                                         *[F.max(f"lead{i}").alias(f"lead{i}") for i in range(1, LEADING + 1)])
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).where("conv_id is not null").distinct()
        whole = whole.join(ids, "conv_id", "full").fillna(0, ["x", "y", "turns"])
    placed = stored(running_total(whole, [*[f"lead{i}" for i in range(1, LEADING + 1)], "conv_id"], F.col("turns") + 1, "place", inclusive=False)
                    .select("conv_id", "x", "y", "place"), "conversations")
    places = placed.agg(F.max("place")).first()[0] or 0

    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("conv_id", "stretch", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"b{c}") for c in "xy"]).join(
        placed.select("conv_id", "place"), "conv_id")
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paths = rows.select("conv_id", "stretch", "depth", "words", *[F.col(c).alias(f"o{c}") for c in "xy"],
                        *[F.bit_xor(c).over(so_far).alias(c) for c in "xy"]).join(bases, ["conv_id", "stretch"])
    paths = paths.select("conv_id", "depth", "words", "place", *[F.col(c).bitwiseXOR(F.col(f"b{c}")).alias(c) for c in "xy"],
                         *[F.col(c).bitwiseXOR(F.col(f"b{c}")).bitwiseXOR(F.col(f"o{c}")).alias(f"p{c}") for c in "xy"])
    fixed = lambda value, *names: [F.lit(value).cast("bigint").alias(c) for c in names]
    root = placed.select("conv_id", "place", *fixed(0, "depth", "words", "x", "y"), *fixed(None, "px", "py"))
    nodes = stored(paths.unionByName(root).groupBy("x", "y").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.min(c).alias(c) for c in ("depth", "words", "px", "py")],
        F.min("place").alias("low"), F.max("place").alias("high")), "nodes")

    children = nodes.where("px is not null").groupBy(F.col("px").alias("x"), F.col("py").alias("y")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    above = nodes.select(F.col("x").alias("px"), F.col("y").alias("py"), F.col("conv_id").alias("parent_conv_id"),
                         F.col("low").alias("plow"), F.col("high").alias("phigh"))
    linked = stored(nodes.join(children, ["x", "y"], "left").fillna(0, ["n_children", "single"]).join(above, ["px", "py"], "left"), "linked")
    shared = linked.where("n_convs > 1").select(
        "x", "y", "px", "py", "depth", "low", "high", "plow", "phigh", (F.col("single") + (F.col("n_children") == 0).cast("bigint")).alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    totals = subtree_totals(shared, places, shard_turns)

    numbers = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    ends = placed.groupBy("x", "y", F.shiftright("conv_id", _ID_BITS).alias("range")).agg(numbers.alias("ids")).repartition(
        "x", "y").sortWithinPartitions("x", "y", "range").mapInArrow(_id_digests, "x bigint, y bigint, ends_sha256 string")
    return linked.join(totals, ["x", "y"], "left").join(ends, ["x", "y"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("leaves", F.lit(1)).cast("bigint").alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).cast("bigint").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
