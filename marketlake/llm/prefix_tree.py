"""The prefix tree of all conversations: which beginnings are shared, and how many words sharing saves.

Every turn becomes a fixed-length step, its digest and word count, and every conversation the path of its
steps; texts never move.  Distinct paths are sorted and dealt into shards.  Each shard writes its part of the
tree as balanced parentheses: ``find_close`` delimits subtrees by way of block minima of the excess, ranks of
``()`` pairs count leaves, and cumulative arrays give members and savings.

Only nodes on the first or the last path of a shard, its *spine*, can occur in other shards too.  They are
merged afterwards, from a table that holds one path or two for each shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.tables import stored

#: Steps that a shard holds at least before it is closed; a single path is never cut.
SHARD_STEPS = 500_000
#: Conversation ids that are joined into one text before a node's ids are.
IDS_PER_BLOCK = 4096

_WORD = r"[^\x20\x09-\x0D]+"
_STEP = np.dtype([("high", "<u8"), ("low", "<u8"), ("words", ">u4")])
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_NONE = np.iinfo(np.int64).max

_NODES = pa.schema([
    ("shard", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()),
    ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ("words", pa.int64()), ("words_above", pa.int64()), ("on_last_path", pa.bool_()), ("is_last_end", pa.bool_())])
_NODE_COLUMNS = ("shard long, node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
                 "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, words long, words_above long, "
                 "on_last_path boolean, is_last_end boolean")


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Position of the parenthesis that closes each of ``opens``.

    It is the first later position whose excess is lower.  ``levels[k]`` holds the minima of blocks of ``2**k``
    positions: the search climbs until a block to the right falls low enough, then descends into it.
    """
    levels = [excess]
    while len(levels[-1]) > 1:
        below = levels[-1]
        even = np.append(below, below[-1:]) if len(below) % 2 else below
        levels.append(np.minimum(even[::2], even[1::2]))
    target = excess[opens] - 1
    at, found = opens.copy(), np.zeros(len(opens), np.int64)
    level = np.full(len(opens), -1)
    searching = np.arange(len(opens))
    for k, minima in enumerate(levels):
        right = np.minimum(at[searching] | 1, len(minima) - 1)
        hit = (right > at[searching]) & (minima[right] <= target[searching])
        found[searching[hit]], level[searching[hit]] = right[hit], k
        searching = searching[~hit]
        at[searching] >>= 1
    for k in range(len(levels) - 1, 0, -1):
        inside = np.flatnonzero(level == k)
        left = found[inside] * 2
        found[inside] = left + (levels[k - 1][left] > target[inside])
        level[inside] = k - 1
    return found


def _range_min(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Least value of each range, from minima of ranges whose length doubles."""
    out = np.empty(len(starts), values.dtype)
    power = np.frexp(ends - starts)[1] - 1
    for k in range(power.max() + 1):
        of = np.flatnonzero(power == k)
        out[of] = np.minimum(values[starts[of]], values[ends[of] - (1 << k)])
        values = np.minimum(values[:-(1 << k)], values[1 << k:]) if len(values) > 1 << k else values
    return out


def _sums(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... values."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def _prefix_ids(path: bytes) -> list[bytes]:
    """An id for every prefix of a path, the empty one first."""
    running = hashlib.blake2b(digest_size=16)
    out = [running.digest()]
    for at in range(0, len(path), _STEP.itemsize):
        running.update(path[at:at + _STEP.itemsize])
        out.append(running.digest())
    return out


def _shared_steps(steps: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many steps each path has in common with the one before it."""
    lengths = np.diff(first)
    path = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(steps)) - first[path]
    before = np.concatenate([[0], lengths[:-1]])[path]
    other = np.where(place < before, first[np.maximum(path - 1, 0)] + place, 0)
    same = (place < before) & (steps["high"] == steps["high"][other]) & (steps["low"] == steps["low"][other])
    ends = np.append(np.flatnonzero(~same), len(steps))
    return np.minimum(ends[np.searchsorted(ends, first[:-1])], first[1:]) - first[:-1]


def tree_part(shard: int, rows: pa.Table) -> pa.RecordBatch:
    """All nodes on the sorted, distinct paths of one shard, with what the shard knows of them."""
    paths = rows["path"].to_pylist()
    steps = np.frombuffer(b"".join(paths), _STEP)
    lengths = np.array([len(p) // _STEP.itemsize for p in paths])
    first = _sums(lengths)
    shared = _shared_steps(steps, first)

    opened = lengths - shared
    closed = np.concatenate([[0], lengths[:-1] - shared[1:]])
    runs = np.concatenate([[1], np.column_stack([closed, opened]).ravel(), [lengths[-1] + 1]])
    signs = np.where(np.arange(len(runs)) % 2, -1, 1)
    parentheses = np.repeat(signs, runs)
    excess = np.cumsum(parentheses)
    opens = np.flatnonzero(parentheses > 0)
    closes = find_close(excess, opens)

    count = len(opens)
    node = np.arange(count)
    after = node + (closes - opens + 1) // 2
    depth = excess[opens] - 1
    by_depth = np.argsort(depth, kind="stable")
    parent = by_depth[np.searchsorted(depth[by_depth] * count + by_depth, (depth - 1) * count + node) - 1]

    ends = np.cumsum(opened)
    members, least = np.zeros(count, np.int64), np.full(count, _NONE)
    members[ends], least[ends] = rows["n_convs"].to_numpy(), rows["conv_id"].to_numpy()
    members = _sums(members)
    n_convs = members[after] - members[node]
    conv_id = _range_min(least, node, after)
    is_new = np.arange(len(steps)) >= np.repeat(first[:-1] + shared, lengths)
    words = np.concatenate([[0], steps["words"][is_new].astype(np.int64)])
    saved = _sums((n_convs - 1) * words)
    pairs = _sums((parentheses[:-1] > 0) & (parentheses[1:] < 0))

    on_last = (node <= ends[-1]) & (after > ends[-1])
    spine = on_last | (node <= lengths[0])
    names = np.full(count, None, object)
    above = np.zeros(count, np.int64)
    for path, nodes in ((0, np.arange(lengths[0] + 1)), (-1, np.flatnonzero(on_last))):
        names[nodes] = _prefix_ids(paths[path])
        above[nodes] = np.cumsum(words[nodes]) - words[nodes]
    texts = np.full(count, None, object)
    texts[ends] = rows["ends_sha256"].to_pylist()
    below_root = node > 0
    columns = [
        np.full(count, shard), names, np.where(below_root, names[parent], None), conv_id, depth,
        pa.array(conv_id[parent], mask=spine[parent] | ~below_root), n_convs,
        np.bincount(parent[below_root & ~spine], minlength=count), pairs[closes] - pairs[opens],
        saved[after] - saved[node], texts, words, above, on_last, node == ends[-1]]
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, _NODES)], schema=_NODES)


def _tree_parts(batches: Iterator[pa.RecordBatch], shard_steps: int) -> Iterator[pa.RecordBatch]:
    """Cut a sorted partition into shards of about ``shard_steps``, numbered in the order of their paths."""
    shard = TaskContext.get().partitionId() << 32
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column("path").nbytes
        if size >= shard_steps * _STEP.itemsize:
            yield tree_part(shard, pa.Table.from_batches(held))
            shard, held, size = shard + 1, [], 0
    if sum(map(len, held)):
        yield tree_part(shard, pa.Table.from_batches(held))


def _step(role: Column, text: Column) -> Column:
    """A turn as hexadecimal text: digest of role and text, then the text's number of words."""
    said = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.md5(said), F.lpad(F.hex(F.regexp_count(text, F.lit(_WORD))), 8, "0"))


def _distinct_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each distinct path with its number of conversations, their least id and a digest of all their ids."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    steps = turns.select("conv_id", F.struct("turn", _step(role, text).alias("step")).alias("said"))
    paths = steps.groupBy("conv_id").agg(F.array_join(F.array_sort(F.collect_list("said"))["step"], "").alias("path"))
    if conversations is not None:
        paths = conversations.select("conv_id").distinct().join(paths, "conv_id", "left")
    paths = paths.select("conv_id", F.unhex(F.coalesce("path", F.lit(""))).alias("path"))
    block = F.floor(F.col("conv_id") / IDS_PER_BLOCK)
    blocks = paths.groupBy("path", block.alias("block")).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ids = F.array_join(F.array_sort(F.collect_list(F.struct("block", "ids")))["ids"], ",")
    return blocks.groupBy("path").agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                      F.sha2(ids, 256).alias("ends_sha256"))


def _merge_spines(spines: DataFrame) -> DataFrame:
    """Put the parts of nodes together that lie in several shards.

    Shards that follow each other share the nodes from the root down to where their paths part.  Each of
    them has subtracted the words of such a node once, and one may have taken its last node for a leaf.
    """
    of_node, of_shard = Window.partitionBy("node"), Window.partitionBy("shard")
    repeated = F.col("shard") > F.min("shard").over(of_node)
    marked = spines.withColumns({"repeated": repeated, "elsewhere": F.count("*").over(of_node) > 1})
    words = F.max(F.when(F.col("repeated"), F.col("words_above") + F.col("words"))).over(of_shard)
    goes_on = F.max(F.col("is_last_end") & F.col("elsewhere")).over(of_shard)
    fixed = marked.withColumns({
        "saved_tokens": F.col("saved_tokens") + F.when(F.col("repeated"), words - F.col("words_above")).otherwise(0),
        "n_leaves": F.col("n_leaves") - (F.col("on_last_path") & goes_on).cast("long")})
    nodes = fixed.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("on_spine"))
    return nodes.join(children, "node", "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("on_spine", F.lit(0))).drop("on_spine")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None,
                      shard_steps: int = SHARD_STEPS) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one at depth 0.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn`` (null first) and, where equal, by
    their content.  A null role or text counts as empty, repeated rows are turns of their own, and other
    columns are ignored.  ``conversations`` may list further ``conv_id`` without any turn.

    A node's members are the conversations that begin with it.  Returns ``conv_id`` (the least member), ``depth``,
    ``parent_conv_id`` (the parent's ``conv_id``; null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes of the subtree, itself included), ``saved_tokens`` (words that need not be stored
    again if every node of the subtree is stored once) and ``ends_sha256`` (digest of the comma-joined ids of
    the members that end here, ascending).  Without conversations there are no rows.
    """
    paths = _distinct_paths(turns, conversations)
    parts = paths.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(
        lambda batches: _tree_parts(batches, shard_steps), _NODE_COLUMNS)
    nodes = stored(parts, "tree_parts")
    spine = stored(_merge_spines(nodes.where("node is not null")), "tree_spine")
    above = spine.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.where("node is null").select(*columns, "parent", "parent_conv_id")
    joined = inner.unionByName(spine.select(*columns, "parent", F.lit(None).cast("long").alias("parent_conv_id")))
    return joined.join(above, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"))
