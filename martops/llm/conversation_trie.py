"""The prefix trie of conversations that share their beginnings.

Training on conversations that start alike can compute each shared beginning
once. Every conversation is first rebuilt: a few turns of its group's first
conversation, then its own later turns. The trie's nodes are the distinct turn
sequences that rebuilt conversations start with.

A sequence of turns is known by its hash product: a turn with hash ``t`` after a
sequence with product ``h`` gives ``h * B + t``. Products of stored conversations
are thus enough to get those of rebuilt ones, whose texts never exist:
``own[k] + (head - own[h]) * B ** (k - h)`` is the product of a borrowed head and
the own turns ``h + 1`` to ``k``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martops.session import read_table, stored

#: Conversations in a group, and the number below which the turns borrowed from its first one stay.
GROUP, BORROWED = 100, 6
#: Odd multipliers of the two 64-bit hash products.
_BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_INVERSES = np.array([pow(int(b), -1, 1 << 64) for b in _BASES], np.uint64)
#: Depths that are summed together along one conversation.
_BLOCK = 1024
#: A node is known by its depth and the two products of its turns.
NODE = ["depth", "f1", "f2"]


def _power(base: np.uint64, exponent: np.ndarray) -> np.ndarray:
    """``base ** exponent`` modulo 2**64, element by element."""
    result, left = np.ones(len(exponent), np.uint64), exponent.astype(np.uint64)
    while left.any():
        result = np.where(left & np.uint64(1), result * base, result)
        base, left = np.multiply(base, base), left >> np.uint64(1)
    return result


def _unsigned(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False).view(np.uint64)


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the turns of sorted conversations and multiply their hashes up to each turn."""
    last, count, carried = None, 0, np.zeros(2, np.uint64)
    for batch in batches:
        if not len(batch):
            continue
        conv = batch.column("conv_id").to_numpy(zero_copy_only=False)
        digest = np.array([d.as_py() for d in batch.column("digest")]).astype("S64")
        turn = np.frombuffer(bytes.fromhex(b"".join(digest.tolist()).decode()), ">u8").reshape(-1, 4).astype(np.uint64)
        index = np.arange(len(conv))
        new = np.concatenate(([conv[0] != last], conv[1:] != conv[:-1]))
        start = np.maximum.accumulate(np.where(new, index, 0))
        going_on = ~np.logical_or.accumulate(new)  # turns of the conversation that the last batch ended with
        position = index - start + 1 + np.where(going_on, count, 0)
        products = []
        for k in range(2):
            scaled = np.cumsum(turn[:, k] * _power(_INVERSES[k], index), dtype=np.uint64)
            before = np.where(start > 0, scaled[start - 1], np.uint64(0))
            up = _power(_BASES[k], index)
            products.append((scaled - before) * up + np.where(going_on, carried[k] * (up * _BASES[k]), np.uint64(0)))
        last, count, carried = conv[-1], position[-1], np.array([p[-1] for p in products], np.uint64)
        columns = [batch.column("conv_id"), batch.column("part"), pa.array(position.astype(np.int64)), *[pa.array(x.view(np.int64)) for x in products]]
        columns += [pa.array(np.ascontiguousarray(turn[:, k]).view(np.int64)) for k in range(4)] + [batch.column("n_chars")]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "part", "position", "h1", "h2", "t1", "t2", "t3", "t4", "n_chars"])


def turn_products(conversations: DataFrame) -> DataFrame:
    """Every turn's position in its conversation, its hash and the product up to it.

    Turns are sorted over all partitions, so a conversation of any length is
    spread; the product of what earlier partitions hold of a conversation is
    added afterwards, from one row per partition.
    """
    order = ["conv_id", "turn", "role", "text"]
    turns = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    turns = turns.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.spark_partition_id().alias("part"), F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(F.concat(F.char_length("role"), F.lit(":"), "role", "text"), 256).alias("digest"),
    )
    kept = stored(
        turns.mapInArrow(_chain, "conv_id long, part int, position long, h1 long, h2 long, t1 long, t2 long, t3 long, t4 long, n_chars long"),
        "turn-products",
    )
    ends = kept.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "position", "h1", "h2")).alias("last"))
    carried: dict[int, tuple[int, int, np.ndarray]] = {}
    last, count, product = None, 0, np.zeros(2, np.uint64)
    for row in ends.orderBy("part").toLocalIterator():
        if row.first == last:
            carried[row.part] = (last, count, product)
        own = np.array([row["last"].h1, row["last"].h2], np.int64).view(np.uint64)
        if row["last"].conv_id == last:  # the whole partition goes on with it
            steps = np.array([row["last"].position])
            product = np.array([product[k] * _power(_BASES[k], steps)[0] + own[k] for k in range(2)], np.uint64)
            count += row["last"].position
        else:
            last, count, product = row["last"].conv_id, row["last"].position, own

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in set(batch.column("part").to_pylist()) & carried.keys():
                conv, turns_before, before = carried[part]
                at = (batch.column("part").to_numpy() == part) & (batch.column("conv_id").to_numpy() == conv)
                position = batch.column("position").to_numpy()
                changed = {"position": np.where(at, position + turns_before, position)}
                for k, name in enumerate(("h1", "h2")):
                    changed[name] = np.where(at, _unsigned(batch, name) + before[k] * _power(_BASES[k], position), _unsigned(batch, name)).view(np.int64)
                for name, values in changed.items():
                    batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(values))
            yield batch

    return kept.mapInArrow(go_on, kept.schema) if carried else kept


def _rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Products of rebuilt beginnings (f) and of the same without the last turn (p)."""
    for batch in batches:
        steps = batch.column("steps").to_numpy()
        found = {}
        for k in range(2):
            head, own, turn = (_unsigned(batch, f"{name}{k + 1}") for name in ("head", "own", "t"))
            found[f"f{k + 1}"] = _unsigned(batch, f"h{k + 1}") + (head - own) * _power(_BASES[k], steps)
            found[f"p{k + 1}"] = np.where(batch.column("depth").to_numpy() > 0, (found[f"f{k + 1}"] - turn) * _INVERSES[k], np.uint64(0))
        names = ["conv_id", "depth", "is_end", "n_chars", "t1", "t2", "t3", "t4"]
        yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + [pa.array(v.view(np.int64)) for v in found.values()], names + list(found))


def rebuilt_beginnings(turns: DataFrame, borrowed: Column) -> DataFrame:
    """One row for every beginning of every rebuilt conversation, the empty one included.

    ``borrowed`` says how many turns a ``conv_id`` takes from its group's first
    conversation, at most ``BORROWED - 1``. Only the turns that can be borrowed
    or cut off are gathered per conversation.
    """
    zero = F.lit(0).cast("long")
    turn = F.struct("position", "h1", "h2", "t1", "t2", "t3", "t4", "n_chars")
    heads = turns.groupBy("conv_id").agg(
        F.max("position").alias("length"), F.sort_array(F.collect_list(F.when(F.col("position") < BORROWED, turn))).alias("start")
    )
    base = heads.select(F.col("conv_id").alias("base"), F.col("start").alias("base_start"))
    convs = heads.withColumn("base", F.col("conv_id") - F.col("conv_id") % GROUP).join(base, "base", "left").select(
        "conv_id", borrowed.cast("long").alias("cut"), "length", "start",
        F.coalesce(F.slice("base_start", 1, borrowed.cast("int")), F.slice("start", 1, 0)).alias("head"),
    )
    end = F.size("head") + F.greatest(F.col("length") - F.col("cut"), zero)
    value = lambda array, at, name: F.coalesce(F.get(array, at)[name], zero)
    convs = convs.select(
        "conv_id", "cut", "head", F.size("head").cast("long").alias("n_head"), end.cast("long").alias("end"),
        *[value("head", F.size("head") - 1, f"h{k}").alias(f"head{k}") for k in (1, 2)],
        *[value("start", F.col("cut").cast("int") - 1, f"h{k}").alias(f"own{k}") for k in (1, 2)],
    )
    hashes = ["h1", "h2", "t1", "t2", "t3", "t4", "n_chars"]
    empty = F.struct(zero.alias("position"), *[zero.alias(c) for c in hashes])
    taken = convs.select("conv_id", "end", F.inline(F.concat(F.array(empty), "head"))).select(
        "conv_id", F.col("position").alias("depth"), "end", *hashes, *[zero.alias(c) for c in ("steps", "head1", "head2", "own1", "own2")]
    )
    own = turns.where(F.col("position") > borrowed).join(convs.drop("head"), "conv_id").select(
        "conv_id", (F.col("position") - F.col("cut") + F.col("n_head")).alias("depth"), "end", *hashes,
        (F.col("position") - F.col("cut")).alias("steps"), "head1", "head2", "own1", "own2",
    )
    schema = "conv_id long, depth long, is_end boolean, n_chars long, t1 long, t2 long, t3 long, t4 long, f1 long, p1 long, f2 long, p2 long"
    return taken.union(own).withColumn("is_end", F.col("depth") == F.col("end")).mapInArrow(_rebuild, schema)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, ...], int, int]]:
    """Node, start and end of each stretch of rows of one node."""
    keys = np.column_stack([batch.column(c).to_numpy() for c in NODE])
    cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
    return ((tuple(keys[a].tolist()), a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a)


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)


def digest_of_ends(beginnings: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at each node.

    Ids are sorted over all partitions and packed into long strings there, so
    the task that digests a node with very many conversations reads few rows
    and holds one batch of them.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("conv_id").to_pylist()
            if ids:
                yield _rows([(*node, ids[a], ",".join(map(str, ids[a:b]))) for node, a, b in _runs(batch)], [*NODE, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, hashlib.sha256()
        for batch in batches:
            ids, done = batch.column("ids"), []
            for found, a, b in _runs(batch):
                if found != node:
                    if node is not None:
                        done.append((*node, running.hexdigest()))
                    node, running = found, hashlib.sha256()
                else:
                    running.update(b",")
                running.update(",".join(ids.slice(a, b - a).to_pylist()).encode())
            if done:
                yield _rows(done, [*NODE, "ends_sha256"])
        if node is not None:
            yield _rows([(*node, running.hexdigest())], [*NODE, "ends_sha256"])

    ends = beginnings.where("is_end").select(*NODE, "conv_id")
    packed = ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    packed = packed.mapInArrow(pack, "depth long, f1 long, f2 long, first long, ids string")
    return packed.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digest, "depth long, f1 long, f2 long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, borrowed: Column | None = None) -> DataFrame:
    """One row per node: its smallest conversation and depth, its parent's, and what its subtree holds.

    Reads conv_id, turn, role and text; other columns are ignored. Turns are
    ordered by turn (null first), ties by role and text; null role or text is
    empty text; repeated rows are turns of their own. An empty table gives no
    rows. ``borrowed`` defaults to the checksum of the decimal conv_id modulo
    ``BORROWED``. ``saved_tokens`` counts characters that need no second pass
    when shared turns are computed once.

    Every row of a node keeps the 256-bit digest of the stored turn that it
    refers to and the product of its parent. Should two different beginnings
    ever get the same products, these differ and the job fails.
    """
    borrowed = F.crc32(F.col("conv_id").cast("string")) % BORROWED if borrowed is None else borrowed
    beginnings = stored(rebuilt_beginnings(turn_products(conversations), borrowed), "beginnings")
    known = ["t1", "t2", "t3", "t4", "p1", "p2"]
    nodes = beginnings.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_chars").alias("n_chars"),
        *[F.min(c).alias(c) for c in known], *[F.max(c).alias(f"{c}_max") for c in known],
    )
    alike = F.lit(True)
    for c in known:
        alike = alike & (F.col(c) == F.col(f"{c}_max"))
    differ = F.raise_error(F.lit("different turns have the same hash product; change the multipliers"))
    nodes = stored(nodes.select(*NODE, "conv_id", "n_convs", "p1", "p2", F.when(alike, F.col("n_chars")).otherwise(differ.cast("long")).alias("n_chars")), "trie-nodes")

    up = [(F.col("depth") - 1).alias("depth"), F.col("p1").alias("f1"), F.col("p2").alias("f2")]
    children = nodes.where("depth > 0").select(*up).groupBy(*NODE).agg(F.count("*").alias("n_children"))
    weighed = nodes.join(children, NODE, "left").select(
        *NODE, "conv_id", "n_convs", "p1", "p2", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"),
        F.floor(F.col("depth") / _BLOCK).alias("block"),
    )
    weighed = stored(weighed, "trie-weights")

    # A node counts for its smallest conversation. A subtree then sums up the
    # nodes of all its members, less those of its own smallest one further up.
    sums = lambda: [F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")]
    totals = weighed.groupBy("conv_id").agg(*sums())
    members = beginnings.select(*NODE, "conv_id").join(totals, "conv_id").groupBy(*NODE).agg(F.sum("leaf").alias("all_leaf"), F.sum("saved").alias("all_saved"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    above = weighed.groupBy("conv_id", "block").agg(*sums()).select("conv_id", "block", *[F.sum(c).over(earlier).alias(f"above_{c}") for c in ("leaf", "saved")])
    within = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    own = lambda c: F.coalesce(F.sum(c).over(within), F.lit(0))
    placed = weighed.select("*", own("leaf").alias("own_leaf"), own("saved").alias("own_saved")).join(above.where("block > 0"), ["conv_id", "block"], "left")
    below = lambda c: F.col(f"all_{c}") - F.col(f"own_{c}") - F.coalesce(f"above_{c}", F.lit(0))

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("f1").alias("p1"), F.col("f2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    return (
        placed.join(members, NODE)
        .join(digest_of_ends(beginnings), NODE, "left")
        .join(parents, ["depth", "p1", "p2"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", below("leaf").alias("n_leaves"), below("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of the ``conversations`` table."""
    return prefix_trie(read_table(spark, folder, "conversations"))
