"""The prefixes that conversations share, as a tree, without rebuilding texts.

Training data often holds conversations put together from parts: the first
turns of one conversation, then later turns of another.  Here such a
conversation is only described (`rebuilds`), and its texts are never written.

A range of turns has a fingerprint: the sum of a hash of each turn times a base
to the power of its place, modulo a prime.  All turns are sorted once, and each
stored turn keeps the sum of those before it.  So the fingerprint of any range
is the difference of two stored sums, and that of a head followed by a tail is
put together from theirs.  Prefixes with equal fingerprints form a node of the
tree.  A node's prefixes are compared by the stored turns that they end with,
which proves them equal from the first turn on; were they not, all is computed
again with other bases.

Sums over subtrees double their reach in each round, so that rounds grow with
the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import WHITE_SPACE, find_words, texts_of
from starmart.operators.joins import broadcast_if_small
from starmart.sources.storage import materialize, temporary_tables

PRIME = (1 << 31) - 1
#: Fingerprints are as many numbers below PRIME.
LANES = range(3)
#: Ids that are joined at once when the conversations that end in a node are listed.
ID_BLOCK = 4096


def _bases(attempt: int) -> list[int]:
    chosen = random.Random(attempt)
    return [chosen.randrange(1 << 20, PRIME) for _ in LANES]


def _powers(bases: list[int], exponents: np.ndarray) -> np.ndarray:
    """Each base to the power of each exponent, modulo PRIME; a row for each exponent."""
    exponents = exponents % (PRIME - 1)  # so negative exponents give inverses
    powers, squares = np.ones((len(exponents), len(bases)), np.int64), np.array(bases, np.int64)
    for bit in range(int(exponents.max(initial=0)).bit_length()):
        odd = (exponents >> bit & 1).astype(bool)
        powers[odd] = powers[odd] * squares % PRIME
        squares = squares * squares % PRIME
    return powers


def _stored_turns(turns: DataFrame, bases: list[int], attempt: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All turns in order, as (row, conv_id, role, text, words, before*, after*).

    `row` numbers them from 0; `before0` and so on are the sums of all earlier
    turns of the table, and `after0` and so on include the turn itself.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, total = TaskContext.get().partitionId(), 0, np.zeros(len(bases), np.int64)
        for batch in batches:
            places = at + np.arange(batch.num_rows)
            hashes = np.stack([batch.column(f"hash{i}").to_numpy() for i in LANES], 1)
            terms = hashes * _powers(bases, places) % PRIME
            after = (total + np.cumsum(terms, 0)) % PRIME
            words = np.diff(find_words(texts_of(batch.column("text")), WHITE_SPACE).bounds)
            columns = [pa.array(np.full(len(places), part)), pa.array(places), *batch.columns[:3], pa.array(words)]
            columns += [pa.array(x) for x in (*((after - terms) % PRIME).T, *after.T)]
            yield pa.RecordBatch.from_arrays(columns, names)
            if len(places):
                at, total = at + len(places), after[-1]

    sums = [f"{side}{i}" for side in ("before", "after") for i in LANES]
    names = ["part", "at", "conv_id", "role", "text", "words", *sums]
    id_type = turns.schema["conv_id"].dataType.simpleString()
    numbers = ", ".join(f"{name} bigint" for name in ["words", *sums])
    stored = store(
        turns.repartitionByRange("conv_id", "turn")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text", *[F.pmod(F.xxhash64(F.lit(attempt), F.lit(i), "role", "text"), F.lit(PRIME)).alias(f"hash{i}") for i in LANES])
        .mapInArrow(scan, f"part bigint, at bigint, conv_id {id_type}, role string, text string, {numbers}")
    )
    # One row for each part reaches the driver: what the parts before it hold.
    last = F.max(F.struct("at", *sums[len(LANES) :])).alias("last")
    row, total, offsets = 0, [0] * len(bases), []
    for part in stored.groupBy("part").agg(last).orderBy("part").collect():
        shift = [pow(base, row, PRIME) for base in bases]
        offsets.append((part["part"], row, *total, *shift))
        total = [(t + s * part["last"][f"after{i}"]) % PRIME for i, (t, s) in enumerate(zip(total, shift))]
        row += part["last"]["at"] + 1
    schema = ", ".join(f"{name} bigint" for name in ["part", "first", *(f"total{i}" for i in LANES), *(f"shift{i}" for i in LANES)])
    whole = [((F.col(f"total{name[-1]}") + F.col(f"shift{name[-1]}") * F.col(name)) % PRIME).alias(name) for name in sums]
    return stored.join(F.broadcast(turns.sparkSession.createDataFrame(offsets, schema)), "part").select(
        (F.col("first") + F.col("at")).alias("row"), "conv_id", "role", "text", "words", *whole
    )


def _lanes(value: Callable[[int], Column | str], name: str) -> list[Column]:
    return [(F.expr(x) if isinstance(x := value(i), str) else x).alias(f"{name}{i}") for i in LANES]


def _prefixes(turns: DataFrame, rebuilds: DataFrame, bases: list[int], store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every prefix of every rebuilt conversation but the empty one, as (conv_id, depth, print*, row, words).

    `row` is the stored turn that the prefix ends with.
    """

    @F.pandas_udf("array<bigint>")
    def powers(exponents):
        return exponents.__class__(list(_powers(bases, exponents.to_numpy())))

    spans = store(
        turns.groupBy("conv_id")
        .agg(F.min(F.struct("row", *[f"before{i}" for i in LANES])).alias("start"), F.count("*").alias("size"))
        .select("conv_id", F.col("start.row").alias("first"), "size", *[F.col(f"start.before{i}").alias(f"start{i}") for i in LANES])
    )
    own = spans.select("conv_id", F.col("first").alias("own_first"), F.col("size").alias("own_size"))
    plans = (
        rebuilds.join(own, "conv_id", "left")
        .join(spans.withColumnRenamed("conv_id", "base_id"), "base_id", "left")
        .selectExpr(
            "conv_id",
            "first",
            "least(head, coalesce(size, 0)) AS head",
            "if(own_size > head, own_first + head, null) AS tail",
            *[f"start{i}" for i in LANES],
        )
    )
    # The sums at the ends of heads and at the starts of tails; a head's fingerprint is 0 where there is none.
    ends = turns.select(F.col("row").alias("end"), *_lanes(lambda i: f"after{i}", "end"))
    tails = turns.select(F.col("row").alias("tail"), *_lanes(lambda i: f"before{i}", "tail"))
    plans = store(
        plans.join(ends, F.expr("head > 0 AND end = first + head - 1"), "left")
        .join(tails, "tail", "left")
        .withColumn("to_start", powers(-F.coalesce("first", F.lit(0))))
        .withColumn("to_tail", powers(F.col("head") - F.coalesce("tail", F.lit(0))))
        .select("*", *_lanes(lambda i: f"coalesce(pmod(end{i} - start{i}, {PRIME}) * to_start[{i}] % {PRIME}, 0)", "head"))
    )
    heads = (
        plans.where("head > 0")
        .withColumn("depth", F.explode(F.expr("sequence(1L, head)")))
        .withColumn("row", F.expr("first + depth - 1"))
        .join(turns.drop("conv_id", "role", "text"), "row")
        .select("conv_id", "depth", "row", "words", *_lanes(lambda i: f"pmod(after{i} - start{i}, {PRIME}) * to_start[{i}] % {PRIME}", "print"))
    )
    rest = (
        turns.drop("role", "text")
        .join(plans.where("tail IS NOT NULL"), "conv_id")
        .where("row >= tail")
        .withColumn("depth", F.expr("head + row - tail + 1"))
        .select("conv_id", "depth", "row", "words", *_lanes(lambda i: f"(head{i} + pmod(after{i} - tail{i}, {PRIME}) * to_tail[{i}]) % {PRIME}", "print"))
    )
    return store(heads.unionByName(rest))


def _all_equal(members: DataFrame, turns: DataFrame) -> bool:
    """Whether the prefixes of each node end with equal turns, looked up where they are stored."""
    several = members.groupBy("depth", "node").agg((F.min("row") < F.max("row")).alias("several")).where("several")
    referred = members.join(broadcast_if_small(several), ["depth", "node"]).select("depth", "node", "row").distinct()
    ends = referred.join(turns.select("row", "role", "text"), "row").groupBy("depth", "node")
    return ends.agg(*[(F.min(c) < F.max(c)).alias(c) for c in ("role", "text")]).where("role OR text").isEmpty()


def prefix_nodes(turns: DataFrame, rebuilds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tree of all prefixes of conversations, as (nodes, ends).

    `turns` has the columns (conv_id, turn, role, text); a conversation's turns
    are ordered by `turn`, null first, and by role and text where that is
    equal.  A null role or text is empty, repeated turns all count, and turns
    without a conversation are left out.  `rebuilds` says with one row (conv_id,
    base_id, head) what each conversation consists of: the first `head` turns of
    `base_id`, or all it has, then its own turns after its first `head`.  Other
    columns of both are ignored, whatever their names.

    `nodes` has a row for each different prefix, named by the smallest of the
    conversations that start with it and its depth: (conv_id, depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens).  The root has
    depth 0 and no parent.  `n_leaves` are the childless nodes at or below a
    node.  `saved_tokens` are the words that needn't be processed again at or
    below it if each node is processed once.  `ends` names the node that each
    conversation ends in: (conv_id, node, depth).  Without conversations both
    are empty.
    """
    spark = turns.sparkSession
    turns = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    rebuilds = rebuilds.select("conv_id", "base_id", F.col("head").cast("bigint"))
    prints = [f"print{i}" for i in LANES]
    with temporary_tables(spark, "conversations") as store:
        for attempt in count():
            bases = _bases(attempt)
            stored = _stored_turns(turns, bases, attempt, store)
            prefixes = _prefixes(stored, rebuilds, bases, store)
            nodes = store(
                prefixes.groupBy("depth", *prints).agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.min("words").alias("words"))
            )
            shared = nodes.where("n_convs > 1").select("depth", *prints, "node")
            members = store(prefixes.join(broadcast_if_small(shared), ["depth", *prints]).select("conv_id", "depth", "node", "row"))
            if _all_equal(members, stored):
                break

        # A prefix of a conversation belongs to the node of another one only if it is listed here.
        elsewhere = members.where("conv_id <> node").select("conv_id", "depth", "node")
        every = rebuilds.agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs")).first()
        root = F.lit(every["node"])

        def ancestors(rows: DataFrame, steps: int) -> DataFrame:
            """Rows of (conv_id, depth) with the node `steps` above them, as (up, depth)."""
            above = rows.where(F.col("depth") >= steps).withColumn("depth", F.col("depth") - steps)
            found = F.when(F.col("depth") == 0, root).otherwise(F.coalesce("node", "conv_id"))
            return above.join(elsewhere, ["conv_id", "depth"], "left").withColumn("up", found).drop("node")

        top = spark.range(1 if every["n_convs"] else 0).select(
            root.alias("conv_id"), F.lit(0).cast("bigint").alias("depth"), F.lit(every["n_convs"]).alias("n_convs"), F.lit(0).cast("bigint").alias("words")
        )
        nodes = nodes.select(F.col("node").alias("conv_id"), "depth", "n_convs", "words").unionByName(top)
        parents = store(ancestors(nodes.withColumn("own_depth", F.col("depth")), 1).select("conv_id", "own_depth", "up"))
        children = parents.groupBy(F.col("up").alias("conv_id"), (F.col("own_depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
        tree = store(
            nodes.join(parents.withColumnsRenamed({"own_depth": "depth", "up": "parent_conv_id"}), ["conv_id", "depth"], "left")
            .join(children, ["conv_id", "depth"], "left")
            .selectExpr(
                "conv_id",
                "depth",
                "parent_conv_id",
                "n_convs",
                "coalesce(n_children, 0) AS n_children",
                "if(n_children IS NULL, 1L, 0L) AS n_leaves",
                "(n_convs - 1) * words AS saved_tokens",
            )
        )
        deepest, steps = tree.agg(F.max("depth")).first()[0] or 0, 1
        while steps <= deepest:
            # So far the sums reach down less than `steps`; those of the nodes `steps` below reach on from there.
            lower = ancestors(tree.select("conv_id", "depth", "n_leaves", "saved_tokens"), steps).groupBy(F.col("up").alias("conv_id"), "depth")
            lower = lower.agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_tokens"))
            tree = store(
                tree.join(lower, ["conv_id", "depth"], "left")
                .withColumn("n_leaves", F.expr("n_leaves + coalesce(more_leaves, 0)"))
                .withColumn("saved_tokens", F.expr("saved_tokens + coalesce(more_tokens, 0)"))
                .drop("more_leaves", "more_tokens")
            )
            steps *= 2

        lengths = prefixes.groupBy("conv_id").agg(F.max("depth").alias("depth"))
        lengths = rebuilds.select("conv_id").join(lengths, "conv_id", "left").select("conv_id", F.coalesce("depth", F.lit(0)).alias("depth"))
        ends = ancestors(lengths, 0).select("conv_id", F.col("up").alias("node"), "depth")
        return materialize(tree, "conversations"), materialize(ends, "conversations")


def ends_digests(ends: DataFrame) -> DataFrame:
    """(node, depth, ends_sha256): SHA-256 of the ascending ids of the conversations that end in a node, with commas.

    Ids are joined in blocks first, and one task reads a node's blocks in
    order, so memory stays bounded however many conversations are alike.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in batches:
            found = []
            for node, depth, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (node, depth) == current:
                    sha.update(b"," + ids.encode())
                    continue
                if sha is not None:
                    found.append((*current, sha.hexdigest()))
                current, sha = (node, depth), hashlib.sha256(ids.encode())
            yield rows(found)
        yield rows([] if sha is None else [(*current, sha.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema)

    schema = pa.schema([("node", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    blocks = ends.groupBy("node", "depth", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(ids.alias("ids"))
    ordered = blocks.repartition("node", "depth").sortWithinPartitions("node", "depth", "block").select("node", "depth", "ids")
    return ordered.mapInArrow(digest, "node bigint, depth bigint, ends_sha256 string")
