"""A Merkle tree over a dataset's rows, kept as a log of its nodes in postorder, with a proof for every row.

Every group of rows has a tree, and a tree of their roots stands above. A node is the hash of up to eight
nodes below it. Nodes enter a tree's log in the order in which they are complete, so a place in the log follows
from a node's height and number alone: proofs fetch the nodes beside a row's way to the root by computed places.

Builders take aligned blocks of 4096 nodes each. A block's subtree is one unbroken stretch of the log, so blocks are
built in parallel whatever the size of their tree, and the few nodes above them in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import stored
from tidewater.sources.tables import read_table

BITS = 3  # a node covers 2^3 nodes of the height below it
LEVELS = 4  # heights that a builder adds
BLOCK = 1 << BITS * LEVELS
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

LOG = "tree string, n long, base int, block long, height int, number long, place long, node string, below array<string>"


def parent(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def count_at(height: int, n: int) -> int:
    """Nodes of one height in a tree of ``n`` leaves."""
    return -(-n >> BITS * height)


def top_height(n: int) -> int:
    return -(-(n - 1).bit_length() // BITS)


def place(height: int, number: int, n: int) -> int:
    """Place in the log of a node: it follows its last leaf, the leaves before that one, and all that those completed."""
    leaf = min((number + 1) << BITS * height, n) - 1
    return height + sum(leaf >> BITS * k for k in range(leaf.bit_length() // BITS + 1))


def completed(nodes: list[str], first: int, height: int, n: int) -> Iterator[tuple[int, int, str]]:
    """(height, number, digest) of ``nodes``, which start at number ``first`` of their height, and of the up to
    four heights above them, in the order in which they are complete."""
    runs: list[list[str]] = [[] for _ in range(min(LEVELS, top_height(n) - height))]
    last = count_at(height, n) - 1
    for number, digest in enumerate(nodes, first):
        yield height, number, digest
        for up, run in enumerate(runs, 1):
            run.append(digest)
            if len(run) < 1 << BITS and number < last:
                break
            digest = parent(run)
            run.clear()
            yield height + up, number >> BITS * up, digest


def field_text(column: str) -> Column:
    """A value as it enters a row's hash: its length in bytes and its text, or a dash for null."""
    text = F.col(column).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_hash(columns: list[str]) -> Column:
    return F.sha2(F.concat(*[field_text(c) for c in columns]), 256)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``at``, a row's place in its group by ``order``, and ``n``, the group's number of rows.

    Rows are dealt out in ranges of group and order, so a large group is spread over many tasks.
    """
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    dealt = stored(dealt.withColumn("__row", F.monotonically_increasing_id()), "manifest_rows")
    dealt = dealt.withColumn("__range", F.shiftright("__row", 33))
    ranges = dealt.groupBy(group, "__range").agg(F.min("__row").alias("__first"), F.count("*").alias("__rows"))
    upto = F.sum("__rows").over(Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("__rows").over(Window.partitionBy(group)).alias("n")
    ranges = ranges.select(group, "__range", (upto - F.col("__rows") - F.col("__first")).alias("__shift"), total)
    return dealt.join(ranges, [group, "__range"]).select(*rows.columns, (F.col("__row") + F.col("__shift")).alias("at"), "n")


def _builder(base: int):
    def build(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("at")
        first, n = nodes["at"][0].as_py(), nodes["n"][0].as_py()
        done = list(completed(nodes["digest"].to_pylist(), first, base, n))
        if base:
            rows = [(h, i, d, []) for h, i, d in done if h > base]
        else:  # leaves and what they complete follow each other without a gap
            rows = [(*done[-1], [d for _, _, d in done[:-1]])]
        heights, numbers, digests, below = zip(*rows) if rows else ([],) * 4
        same = lambda value, kind: pa.array([value] * len(rows), kind)
        return pa.table(
            {
                "tree": same(nodes["tree"][0].as_py(), pa.string()),
                "n": same(n, pa.int64()),
                "base": same(base, pa.int32()),
                "block": same(first >> BITS * LEVELS, pa.int64()),
                "height": pa.array(heights, pa.int32()),
                "number": pa.array(numbers, pa.int64()),
                "place": pa.array([place(h, i, n) for h, i in zip(heights, numbers)], pa.int64()),
                "node": pa.array(digests, pa.string()),
                "below": pa.array(below, pa.list_(pa.string())),
            }
        )

    return build


def block_of(at: str) -> Column:
    return F.shiftright(at, BITS * LEVELS).alias("block")


def build_log(leaves: DataFrame) -> DataFrame:
    """The log of every tree. ``leaves`` has tree, at, n and digest.

    A row holds the ``node`` at ``place`` and, for the nodes that a block of leaves completes, those ``below`` it, which
    take the places just before.
    """
    largest = leaves.agg(F.max("n")).first()[0] or 1
    nodes, log = leaves.select("tree", "at", "n", "digest"), None
    for base in range(0, max(1, top_height(largest)), LEVELS):
        part = stored(nodes.groupBy("tree", block_of("at")).applyInArrow(_builder(base), LOG), "manifest_log")
        log = part if log is None else log.unionByName(part)
        nodes = part.where(F.col("height") == base + LEVELS).select("tree", F.col("number").alias("at"), "n", F.col("node").alias("digest"))
    return log


def roots(log: DataFrame) -> DataFrame:
    """(tree, digest): the root is the log's last node."""
    return log.groupBy("tree").agg(F.max_by("node", "place").alias("digest"))


def _prover(base: int, names: list[str]):
    def prove(nodes: pa.Table, log: pa.Table) -> pa.Table:
        """Add the siblings on each node's way up: those within its block, then those of the block's root."""
        numbers, n = nodes["at"].to_pylist(), (nodes["n"][0].as_py() if len(nodes) else 0)
        held = {place(base, i, n): d for i, d in zip(numbers, nodes["digest"].to_pylist())} if base else {}
        for at, node, below in zip(*(log[c].to_pylist() for c in ("place", "node", "below"))):
            held.update(zip(range(at - len(below), at + 1), [*below, node]))
        above = [(log[c][0].as_py() if len(log) else None) or [] for c in ("left", "right")]
        runs: dict[tuple[int, int], list[str]] = {}
        left, right = [], []
        for number in numbers:
            sides: tuple[list[str], list[str]] = ([], [])
            for up in range(min(LEVELS, top_height(n) - base)):
                own = number >> BITS * up
                run = own >> BITS
                if (up, run) not in runs:
                    ends = min((run + 1) << BITS, count_at(base + up, n))
                    runs[up, run] = [held[place(base + up, i, n)] for i in range(run << BITS, ends)]
                k = own - (run << BITS)
                sides[0].append("".join(runs[up, run][:k]))
                sides[1].append("".join(runs[up, run][k + 1 :]))
            left.append(sides[0] + above[0])
            right.append(sides[1] + above[1])
        texts = pa.list_(pa.string())
        return nodes.select(names).append_column("left", pa.array(left, texts)).append_column("right", pa.array(right, texts))

    return prove


def prove(leaves: DataFrame, log: DataFrame, above: DataFrame | None = None) -> DataFrame:
    """Add ``left`` and ``right`` to every leaf: for each step up to the root, the digests on either side.

    A leaf hashed between the two texts of each step in turn gives the root. ``above`` (tree, left, right) goes on
    from a tree's root to that of the tree above it.
    """
    largest = leaves.agg(F.max("n")).first()[0] or 1
    bases = list(range(0, max(1, top_height(largest)), LEVELS))
    ways = None  # from the nodes at the height of the next blocks' roots
    for base in reversed(bases):
        part = log.where(F.col("base") == base).select("tree", "block", "n", "place", "node", "below")
        top = F.col("n") <= 1 << BITS * (base + LEVELS)
        steps = [F.lit(None).cast("array<string>").alias(c) for c in ("left", "right")]
        if above is not None:
            part = part.join(above.select("tree", F.col("left").alias("up_left"), F.col("right").alias("up_right")), "tree", "left")
            steps = [F.when(top, F.col(f"up_{c}")).alias(c) for c in ("left", "right")]
        if ways is not None:
            part = part.join(ways.select("tree", F.col("at").alias("block"), F.col("left").alias("on_left"), F.col("right").alias("on_right")), ["tree", "block"], "left")
            steps = [F.coalesce(s, F.col(f"on_{c}")).alias(c) for s, c in zip(steps, ("left", "right"))]
        part = part.select("tree", "block", "place", "node", "below", *steps)
        if base:
            nodes = log.where((F.col("height") == base) & (F.col("n") > 1 << BITS * base))
            nodes = nodes.select(*[F.col(c).alias(name) for c, name in (("tree", "tree"), ("number", "at"), ("n", "n"), ("node", "digest"))])
        else:
            nodes = leaves
        schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema), "left array<string>", "right array<string>"])
        both = nodes.groupBy("tree", block_of("at")).cogroup(part.groupBy("tree", "block"))
        ways = both.applyInArrow(_prover(base, nodes.columns), schema)
        if base:
            ways = stored(ways, "manifest_ways")
    return ways


def folded(leaf: Column | str, left: Column | str = "left", right: Column | str = "right") -> Column:
    """The root that a leaf gives with the digests beside its way up."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(F.arrays_zip(F.col(left), F.col(right)), start, lambda d, s: F.sha2(F.concat(s[left], d, s[right]), 256))


def manifest(rows: DataFrame, tree: Column, order: str, digest: str) -> DataFrame:
    """Add to every row its tree's root ``subroot``, the dataset's ``root``, and its proof ``left`` and ``right``.

    ``digest`` names the column of row hashes. A tree's rows ascend by ``order`` (null first), then by digest; trees
    ascend by the bytes of ``tree``, null first. Repeated rows are leaves of their own. Columns that have the new names are
    replaced. An empty table gives no rows.
    """
    kept = [f"row.`{c}`" for c in rows.columns if c not in ("subroot", "root", "left", "right")]
    # A key that is never null and keeps the order of trees.
    key = F.coalesce(F.concat(F.lit("="), tree), F.lit(""))
    named = rows.select(key.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct("*").alias("row"))
    leaves = stored(numbered(stored(named, "manifest_leaves"), "tree", ["order", "digest"]), "manifest_places")
    log = build_log(leaves)
    subroots = stored(roots(log), "manifest_roots")
    tops = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "tree", ["name"])
    tops = stored(tops, "manifest_places")
    top_log = build_log(tops)
    above = prove(tops, top_log).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "left", "right")
    above = stored(above.crossJoin(F.broadcast(roots(top_log).select(F.col("digest").alias("root")))), "manifest_tops")  # one root
    proven = prove(leaves, log, above)
    return proven.join(above.select("tree", "subroot", "root"), "tree").select(*kept, "subroot", "root", "left", "right")


def verified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prove every document against the root of its language and of all, and find those that were changed.

    To show what a proof catches, each document whose id's CRC-32 is divisible by three is checked with the letters
    A to Z of its text in lower case.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = read_table(spark, sf_dir, "documents", columns).withColumn("leaf", row_hash(columns))
    docs = docs.withColumn("text", F.translate("text", LETTERS, LETTERS.lower()))
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    hashed = docs.select("doc_id", "lang", "leaf", F.when(changed, row_hash(columns)).otherwise(F.col("leaf")).alias("claimed"))
    siblings = F.array_join(F.transform(F.arrays_zip("left", "right"), lambda s: F.concat(s["left"], s["right"])), "")
    proven = manifest(hashed, F.col("lang"), "doc_id", "leaf").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded("claimed").alias("folded_root")
    )
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
