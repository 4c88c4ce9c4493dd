"""Tree of the openings that conversations share.

A node is a sequence of turns with which conversations start. Levels are peeled
off from the deepest: conversations that end at a level join the nodes that
survive there, all lose their last turn, and what is now equal is merged. Counts
are summed up on the way, so nodes are found and aggregated in one pass.

Conversations are sorted by their turns and cut into ranges, each of which one
task peels. Only nodes on the first and last path of a range can go on in
another range; these are peeled once more at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercatus.session import stored

# bytes that name a node
KEY = 16
ROOT = bytes(KEY)
# ids put into one row for a node's list of conversations
LISTED = 50_000
EMPTY_LIST = hashlib.sha256(b"").hexdigest()

# what is summed up for a node at a depth before it is complete
PARTIAL = pa.struct([(c, pa.int64()) for c in ("depth", "n_convs", "conv_id", "n_children", "n_leaves", "saved")])
NODE = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                  ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                  ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
                  ("path", pa.binary()), ("sizes", pa.list_(pa.int64())), ("partial", pa.list_(PARTIAL))])
NODE_SQL = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
            "n_leaves long, saved_tokens long, path binary, sizes array<long>, partial array<struct<depth:long,"
            "n_convs:long,conv_id:long,n_children:long,n_leaves:long,saved:long>>")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes) of every conversation: the keys of its nodes in a row, and the bytes of each text."""
    role, text = (F.coalesce(turns[c], F.lit("")) for c in ("role", "text"))
    # the length of the role keeps it apart from the text
    mark = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    said = turns.where(turns["conv_id"].isNotNull()).select(
        turns["conv_id"].cast("long").alias("conv_id"),
        F.struct(turns["turn"], mark.alias("mark"), F.octet_length(text).cast("long").alias("size")).alias("said"))
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"))
        said = said.unionByName(silent, allowMissingColumns=True)
    # texts are left behind before the shuffle; collect_list passes over nulls
    listed = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def chain(batches):
        for batch in batches:
            paths = []
            for marks in batch.column("marks").to_pylist():
                node, path = ROOT, []
                for mark in marks:
                    node = hashlib.blake2b(node + mark, digest_size=KEY).digest()
                    path.append(node)
                paths.append(b"".join(path))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.binary()),
                                              batch.column("sizes")], names=["conv_id", "path", "sizes"])

    return listed.select("conv_id", F.col("said.mark").alias("marks"), F.col("said.size").alias("sizes")).mapInArrow(
        chain, "conv_id long, path binary, sizes array<long>")


def peel(table: pa.Table, whole: bool) -> Iterator[pa.Table]:
    """Nodes of conversations in order of their paths, from the deepest level up.

    Unless the table is the ``whole``, nodes on its first and last path come
    out as partial sums, with the path they lie on.
    """
    paths = table.column("path").combine_chunks().cast(pa.large_binary())
    depths = np.array([len(p) // KEY for p in paths.to_pylist()], np.int64)
    start = np.cumsum(depths) - depths
    keys = np.frombuffer(b"".join(paths.to_pylist()), np.uint64).reshape(-1, 2)
    sizes = table.column("sizes").combine_chunks().flatten().to_numpy()
    partial = table.column("partial").combine_chunks()
    ended_at = np.repeat(np.arange(len(depths)), np.diff(partial.offsets.to_numpy()))
    ended = np.stack([partial.flatten().field(i).to_numpy() for i in range(PARTIAL.num_fields)])
    order = np.argsort(ended[0], kind="stable")
    ended_at, ended = ended_at[order], ended[:, order]

    def key_at(row, depth):
        return keys[start[row] + depth - 1] if depth else np.zeros((len(row), 2), np.uint64)

    rows, sums, below = np.zeros(0, np.int64), np.zeros((5, 0), np.int64), None
    open_parts: dict[int, list[tuple]] = {0: [], len(depths) - 1: []}
    for depth in range(int(depths.max()), -1, -1):
        new = slice(*np.searchsorted(ended[0], [depth, depth + 1]))
        at = np.concatenate([rows, ended_at[new]])
        if not len(at):
            continue
        order = np.argsort(at, kind="stable")
        at, values = at[order], np.concatenate([sums, ended[1:, new]], axis=1)[:, order]
        key = key_at(at, depth)
        first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]).any(axis=1)]))
        node_of = np.empty(len(order), np.int64)
        node_of[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(at))))
        at, key = at[first], key[first]
        n, least, children, leaves, saved = (
            (np.minimum if i == 1 else np.add).reduceat(v, first) for i, v in enumerate(values))
        done = np.ones(len(at), bool)
        if not whole:
            for row, i in ((len(depths) - 1, -1), (0, 0)):
                if depths[row] >= depth and done[i] and (key_at(np.array([row]), depth)[0] == key[i]).all():
                    done[i] = False
                    open_parts[row].append((depth, n[i], least[i], children[i], leaves[i], saved[i]))
        if below is not None:
            # the level below can now name its parents, but not those still open
            parent = node_of[: len(rows)]
            yield nodes(below, least[parent], ~done[parent])
        leaves = np.where(children, leaves, 1)
        saved = saved + (n - 1) * (sizes[start[at] + depth - 1] if depth else 0)
        above = key_at(at, depth - 1) if depth else None
        columns = [key, above, np.full(len(at), depth), least, n, children, leaves, saved]
        below = [c if c is None else c[done] for c in columns]
        rows, sums = at[done], np.stack([n, least, np.ones(len(n), np.int64), leaves, saved])[:, done]
    if below is not None and len(below[0]):
        yield nodes(below, np.zeros(len(below[0]), np.int64), np.ones(len(below[0]), bool))
    for row, parts in open_parts.items():
        if parts:
            columns = [pa.nulls(1, f.type) for f in NODE][:9]
            values = [dict(zip([f.name for f in PARTIAL], map(int, p))) for p in parts]
            yield pa.Table.from_arrays([*columns, pa.array([paths[row].as_py()]), table.column("sizes").take([row]),
                                        pa.array([values], NODE.field("partial").type)], schema=NODE)


def nodes(level: list, parent_conv: np.ndarray, unknown: np.ndarray) -> pa.Table:
    """Complete nodes of one level as rows."""
    key, above, depth, least, n, children, leaves, saved = level
    named = lambda k: pa.array([k[i].tobytes() for i in range(len(k))], pa.binary())
    found = [named(key), pa.nulls(len(key), pa.binary()) if above is None else named(above), depth, least,
             pa.array(parent_conv, mask=unknown), n, children, leaves, saved]
    return pa.Table.from_arrays([*found, *(pa.nulls(len(key), f.type) for f in list(NODE)[9:])], schema=NODE)


def peeled(paths: DataFrame, whole: bool) -> DataFrame:
    """Peel each partition of (path, sizes, partial), whose rows are in order."""
    schema = pa.schema([NODE.field(c) for c in ("path", "sizes", "partial")])

    def run(batches):
        table = pa.Table.from_batches([b.cast(schema) for b in batches if b.num_rows], schema)
        if table.num_rows:
            for part in peel(table, whole):
                yield from part.to_batches()

    return paths.select(*schema.names).mapInArrow(run, NODE_SQL)


def list_hashes(members: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the comma-joined ids of each node's ``conv_id``, in order.

    The ids of a node may spread over many tasks, which join them into texts;
    only these texts then meet, and they stream through the hash.
    """
    def join(batches):
        node, ids = None, []

        def row():
            return [(node, ids[0], ",".join(map(str, ids)))] if ids else []

        for batch in batches:
            found = []
            for new, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if new != node or len(ids) == LISTED:
                    found += row()
                    node, ids = new, []
                ids.append(conv)
            yield rows(found)
        yield rows(row())

    def rows(found):
        columns = list(zip(*found)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.string()))],
                                          names=["node", "first", "ids"])

    def digest(batches):
        node, total = None, None
        for batch in batches:
            found = []
            for new, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if new == node:
                    total.update(b"," + ids.encode())
                    continue
                if total:
                    found.append((node, total.hexdigest()))
                node, total = new, hashlib.sha256(ids.encode())
            yield hashes(found)
        yield hashes([(node, total.hexdigest())] if total else [])

    def hashes(found):
        columns = list(zip(*found)) or [(), ()]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.string())],
                                          names=["node", "ends_sha256"])

    texts = (members.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
             .mapInArrow(join, "node binary, first long, ids string"))
    return (texts.repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


def opening_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns``, the empty one included.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by number, null
    first, and those of one number by their content; a null role or text is
    empty; rows without a conv_id are left out, repeated rows are repeated turns.
    ``conversations`` may list further ids in conv_id, which have no turn. A
    node's ``conv_id`` is the smallest of its ``n_convs`` members, and
    ``parent_conv_id`` that of the node one turn shorter. ``saved_tokens`` counts
    the bytes of last texts that its subtree stores once instead of once for
    each member. Without conversations there is no node.
    """
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    # equal conversations are merged first, so that no path holds many rows
    ended = paths.groupBy("path").agg(F.count("*").alias("n"), F.min("conv_id").alias("least"),
                                      F.first("sizes").alias("sizes"))
    none = F.lit(0).cast("long")
    partial = F.array(F.struct(F.size("sizes").cast("long").alias("depth"), F.col("n").alias("n_convs"),
                               F.col("least").alias("conv_id"), none.alias("n_children"), none.alias("n_leaves"),
                               none.alias("saved")))
    ranges = stored(ended.select("path", "sizes", partial.alias("partial")), "conversation-ends")
    first = stored(peeled(ranges.repartitionByRange("path").sortWithinPartitions("path"), whole=False), "peeled")
    # two rows for each range at most
    rest = stored(peeled(first.where("path IS NOT NULL").repartition(1).sortWithinPartitions("path"), whole=True),
                  "peeled-edges")
    inner = first.where("path IS NULL")
    parents = rest.select(F.col("node").alias("parent"), F.col("conv_id").alias("of_parent"))
    found = (inner.where("parent_conv_id IS NOT NULL").unionByName(rest).unionByName(
        inner.where("parent_conv_id IS NULL").join(parents, "parent")
        .withColumn("parent_conv_id", F.col("of_parent")).drop("of_parent")))
    key = F.when(F.length("path") == 0, F.lit(ROOT)).otherwise(F.substring("path", -KEY, KEY))
    lists = list_hashes(paths.select(key.alias("node"), "conv_id"))
    return (found.join(lists, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(EMPTY_LIST)).alias("ends_sha256")))
