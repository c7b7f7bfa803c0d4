"""The trie of turns that conversations share from their start, and what sharing saves.

Conversations are sorted by their turns and cut into shards of about equal size,
so a first turn or a whole conversation that very many have in common spreads
over several shards.  A shard keeps its part of the trie as balanced parentheses:
a node opens before its subtree and closes after it.  Only nodes on the two
outermost paths of a shard, its spines, can go on in another one.  Their figures
add up, because each node is owned by the first shard that has it, and a childless
one by the last.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsight._shipping import ship_by_value
from tabsight.llm.tables import stored

DIGEST = 16
BLOCK = 64
SHARD_TURNS = 200_000
LEAST_TURNS = 5_000
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODES = ("shard int, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
         "ends_sha256 string, node binary, parent_node binary, ends string")


class Parentheses:
    """Balanced parentheses, with the least and greatest excess of opened ones in blocks and in pairs of ever larger ranges."""

    def __init__(self, opens: np.ndarray):
        self.n_blocks = 1 << (math.ceil(len(opens) / BLOCK) - 1).bit_length()
        excess = np.zeros(self.n_blocks * BLOCK, np.int64)
        excess[:len(opens)] = np.cumsum(np.where(opens, 1, -1))
        self.excess = excess.reshape(-1, BLOCK)
        self.least, self.most = np.zeros((2, 2 * self.n_blocks), np.int64)
        self.least[self.n_blocks:], self.most[self.n_blocks:] = self.excess.min(axis=1), self.excess.max(axis=1)
        n = self.n_blocks
        while n > 1:
            n //= 2
            self.least[n:2 * n] = self.least[2 * n:4 * n].reshape(n, 2).min(axis=1)
            self.most[n:2 * n] = self.most[2 * n:4 * n].reshape(n, 2).max(axis=1)

    def holds(self, ranges: np.ndarray, excess: np.ndarray) -> np.ndarray:
        """Whether an excess occurs in a range; it changes by one at a time."""
        return (self.least[ranges] <= excess) & (excess <= self.most[ranges])

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """Where the parentheses that open at ``at`` close: the next place with an excess of one less."""
        block, place = np.divmod(at, BLOCK)
        wanted = self.excess[block, place] - 1
        near = (self.excess[block] == wanted[:, None]) & (np.arange(BLOCK) > place[:, None])
        inside = near.any(axis=1)
        out = block * BLOCK + near.argmax(axis=1)
        far = np.flatnonzero(~inside)
        ranges, wanted = block[far] + self.n_blocks, wanted[far]
        open_ = np.arange(len(far))
        while len(open_):
            own = ranges[open_]
            beside = (own % 2 == 0) & self.holds(own + 1, wanted[open_])
            ranges[open_] = np.where(beside, own + 1, own // 2)
            open_ = open_[~beside]
        open_ = np.flatnonzero(ranges < self.n_blocks)
        while len(open_):
            left = 2 * ranges[open_]
            ranges[open_] = np.where(self.holds(left, wanted[open_]), left, left + 1)
            open_ = open_[ranges[open_] < self.n_blocks]
        block = ranges - self.n_blocks
        out[far] = block * BLOCK + (self.excess[block] == wanted[:, None]).argmax(axis=1)
        return out


def shared_turns(one: bytes | None, other: bytes | None) -> int:
    """How many first turns two conversations share; -1 if there is only one."""
    if one is None or other is None:
        return -1
    n = min(len(one), len(other)) // DIGEST
    return next((d for d in range(n) if one[d * DIGEST:(d + 1) * DIGEST] != other[d * DIGEST:(d + 1) * DIGEST]), n)


def names_of(path: bytes, depth: int) -> list[bytes]:
    """A digest of each start of a conversation, up to ``depth`` turns."""
    state, out = hashlib.md5(), []
    for d in range(depth + 1):
        out.append(state.digest())
        state.update(path[d * DIGEST:(d + 1) * DIGEST])
    return out


def shard_nodes(rows: pd.DataFrame, border: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard.  Those that other shards have too get a name, and figures that add up over the shards."""
    rows = rows.sort_values(["path", "conv_id"])
    paths, ids = rows["path"].tolist(), rows["conv_id"].to_numpy()
    before, after = (None if pd.isna(x) else bytes(x) for x in border.loc[0, ["before", "after"]])
    lengths = np.array([len(p) // DIGEST for p in paths])
    turns = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    starts = np.cumsum(lengths) - lengths

    # Turns that each conversation shares with the one before it.
    common = np.minimum(lengths[1:], lengths[:-1])
    conv = np.repeat(np.arange(1, len(paths)), common)
    place = np.arange(len(conv)) - np.repeat(np.cumsum(common) - common, common)
    differs = (turns[starts[conv] + place] != turns[starts[conv - 1] + place]).any(axis=1)
    np.minimum.at(common, conv[differs] - 1, place[differs])
    common = np.concatenate([[-1], common])

    # Nodes in the order in which they open.
    fresh = lengths - common
    n = int(fresh.sum())
    conv = np.repeat(np.arange(len(paths)), fresh)
    depth = np.arange(n) - np.repeat(np.cumsum(fresh) - fresh, fresh) + common[conv] + 1
    closes = np.concatenate([[0], lengths[:-1] - common[1:]])
    at = np.arange(n) + np.cumsum(closes)[conv]
    opens = np.zeros(2 * n, bool)
    opens[at] = True
    end = np.arange(n) + (Parentheses(opens).find_close(at) - at + 1) // 2
    by_depth = np.sort(depth * n + np.arange(n))
    parent = by_depth[np.maximum(np.searchsorted(by_depth, (depth - 1) * n + np.arange(n)) - 1, 0)] % n

    seen, goes_on = shared_turns(before, paths[0]), shared_turns(paths[-1], after)
    owned = np.arange(n) > seen
    spine = ~owned | (end == n) & (depth <= goes_on)
    leaf = opens[at] & ~opens[at + 1]
    leaf[-1] &= goes_on < lengths[-1]
    stops = np.cumsum(fresh) - 1

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[end] - total[:-1]

    members = below(np.bincount(stops, minlength=n))
    sizes = np.concatenate([*rows["sizes"], np.zeros(1)]).astype(np.int64)
    size = np.where(depth > 0, sizes[starts[conv] + np.maximum(depth, 1) - 1], 0)
    ranges = np.column_stack([conv, conv + members]).ravel()
    smallest = np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max), ranges)[::2]

    texts = np.full(n, "", object)
    cuts = np.flatnonzero(np.diff(stops, prepend=-1, append=n))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        texts[stops[a]] = ",".join(map(str, ids[a:b].tolist()))
    names = np.full(n, None, object)
    first, last = np.arange(seen + 1), np.flatnonzero(end == n)[:goes_on + 1]
    names[first], names[last] = (np.array([*names_of(path, len(nodes) - 1), None], object)[:-1] for path, nodes in ((paths[0], first), (paths[-1], last)))
    return pd.DataFrame({
        "shard": int(border.loc[0, "shard"]), "conv_id": smallest, "depth": depth,
        "parent_conv_id": pd.array(smallest[parent], "Int64"),
        "n_convs": members, "n_children": np.bincount(parent[owned & (depth > 0)], minlength=n), "n_leaves": below(leaf), "saved_tokens": below((members - owned) * size),
        "ends_sha256": [None if s else hashlib.sha256(t.encode()).hexdigest() for s, t in zip(spine.tolist(), texts)],
        "node": names, "parent_node": np.where(depth > 0, names[parent], None), "ends": np.where(spine & (texts != ""), texts, None)})


def conversation_paths(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Per conversation the digests of its turns, end to end in ``path``, and the code points of their texts in ``sizes``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    told = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), F.struct(
        "turn", role.alias("role"), F.md5(F.concat(F.length(role), F.lit(" "), role, text)).alias("digest"), F.length(text).cast("bigint").alias("size")).alias("t"))
    paths = told.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.size").alias("sizes"))
    if ids is None:
        return paths
    known = ids.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
    return known.join(paths, "conv_id", "full").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("sizes", F.expr("cast(array() as array<bigint>)")).alias("sizes"))


def ends_of(parts: DataFrame) -> DataFrame:
    """The digest of all that ends at each spine node, read in order of the shards, never whole."""
    def digest(batches):
        now, state = None, None
        for batch in batches:
            done = []
            for node, ends in zip(*(batch.column(c).to_pylist() for c in ("node", "ends"))):
                if node != now:
                    done.append((now, state))
                    now, state = node, hashlib.sha256(ends.encode())
                else:
                    state.update(f",{ends}".encode())
            done = [(node, s.hexdigest()) for node, s in done if s]
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    ordered = parts.where("ends is not null").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    return ordered.mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct start of conversations, from the start without turns to whole conversations.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; ``ids`` may name
    conversations (``conv_id``) that have no turns.  A conversation's turns go by
    number, null first, and those of the same number by role and then in a fixed
    order.  A null role or text counts as empty; repeated rows are turns of their
    own.  Rows without a ``conv_id`` and other columns are ignored.  An empty
    table gives no rows.

    A node is named by ``conv_id``, the smallest id among the conversations that
    start with it, and ``depth``, its number of turns.  ``parent_conv_id`` is that
    of the node one turn up.  ``n_convs`` are the conversations that start with
    it, ``n_children`` the nodes one turn further, and ``n_leaves`` those in its
    subtree that nothing follows.  ``saved_tokens`` sums up what is saved in the
    subtree if each shared turn is read once: the code points of a node's last
    text for every conversation but one.  ``ends_sha256`` is the digest of the ids,
    in order and joined by commas, of the conversations that end there.
    """
    spark = turns.sparkSession
    paths = stored(conversation_paths(turns, ids), "conversation_paths")
    n = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    parallel = min(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(n / LEAST_TURNS))
    shards = stored(paths.repartitionByRange(max(1, parallel, math.ceil(n / SHARD_TURNS)), "path", "conv_id").withColumn("shard", F.spark_partition_id()), "shards")
    # One row for each shard.
    ordered = Window.orderBy("shard")
    borders = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "shard", F.lag("last").over(ordered).alias("before"), F.lead("first").over(ordered).alias("after"))
    nodes = stored(shards.groupBy("shard").cogroup(borders.groupBy("shard")).applyInPandas(shard_nodes, NODES), "trie_nodes")

    parts = nodes.where("node is not null")
    merged = parts.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_node").alias("parent_node"),
                                       *(F.sum(c).alias(c) for c in COUNTS)).join(ends_of(parts), "node", "left")
    merged = stored(merged.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest()))), "spines")
    # Parents on a spine are known only now; each shard looks them up for its own nodes.
    above = merged.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("above"))
    in_shard = parts.select("shard", F.col("node").alias("parent_node")).join(above, "parent_node")
    out = ("conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256")
    whole = nodes.where("node is null").join(in_shard, ["shard", "parent_node"], "left").withColumn("parent_conv_id", F.coalesce("above", F.when(F.col("depth") > 0, F.col("parent_conv_id"))))
    return whole.select(*out).union(merged.join(above, "parent_node", "left").withColumn("parent_conv_id", F.col("above")).select(*out))


ship_by_value(__name__)
