"""Comparing the members of large groups without emitting or collecting all their pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members that one task compares at once. Larger groups are cut into blocks, and each two blocks meet in a task.
BLOCK_ROWS = 20_000


def shared_keys(postings: DataFrame, key: str, node: str) -> DataFrame:
    """The rows whose ``key`` occurs with two or more different nodes, one of each (key, node). Both are longs, never null.

    Most keys occur once, so rows are sorted by key and compared with their neighbours,
    a batch at a time. Only the last row waits for the next batch: a hot key takes no memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_shared = [], False
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([*held, batch])
            keys, nodes = table[key].to_numpy(), table[node].to_numpy()
            at = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])))
            same = keys[at[1:]] == keys[at[:-1]]
            shared = np.append(held_shared, same) | np.append(same, False)
            yield from table.take(at[:-1][shared[:-1]]).to_batches()
            held, held_shared = table.slice(at[-1], 1).to_batches(), shared[-1]
        if held_shared:
            yield from held

    return postings.repartition(key).sortWithinPartitions(key, node).mapInArrow(run, postings.schema)


def in_blocks(members: DataFrame, key: str, node: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``block``: any two members of a key share at least one block, and a block holds about 2 * block_rows members.

    Keys with the same members count once. A group within ``block_rows`` is one block. A larger one is dealt into parts by a
    hash of its nodes, and every two parts form a block, so a hot group is spread
    over many tasks and no pair of members is missed.
    """
    sizes = members.groupBy(key).agg(F.count("*").alias("_n"), F.bit_xor(F.xxhash64(node)).alias("_members")).where("_n > 1")
    sizes = sizes.groupBy("_n", "_members").agg(F.min(key).alias(key)).drop("_members")
    parts = F.ceil(F.col("_n") / block_rows).cast("int")
    dealt = (
        members.join(sizes, key)
        .withColumn("_parts", parts)
        .withColumn("_own", F.pmod(F.xxhash64(node), F.col("_parts")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .where("_parts = 1 or _own <> _other")
    )
    block = F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return dealt.withColumn("block", block).drop("_n", "_parts", "_own", "_other")


def each_block(blocks: DataFrame, schema: str, compare: Callable[[dict[str, list | np.ndarray]], list[tuple]]) -> DataFrame:
    """Apply ``compare`` to the rows of each ``block``, given as columns; it returns tuples that fit ``schema``."""
    names = [part.strip().split(" ")[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            keys = table["block"].to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            columns = {
                n: table[n].to_numpy() if pa.types.is_integer(table[n].type) else table[n].to_pylist()
                for n in table.column_names
            }
            out: list[tuple] = []
            for start, end in zip(cuts, cuts[1:]):
                if end - start > 1:
                    out += compare({n: c[start:end] for n, c in columns.items()})
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=names)

    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables that never cut a run of equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy()
        start = int(np.searchsorted(keys, keys[-1]))
        if start or (held and held[-1].column(held[-1].schema.get_field_index(key))[-1].as_py() != keys[0]):
            if start:
                yield pa.Table.from_batches([*held, batch.slice(0, start)])
            else:
                yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def forest(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Edges that connect the members 0..n-1 exactly as all their links would.

    ``linked(i, rest)`` says which of the members ``rest`` are linked to member i. A
    member found once is not compared again with those already connected, so a tight
    group costs about one comparison a member.
    """
    rest, edges = np.arange(n), []
    while rest.size:
        frontier, rest = [int(rest[0])], rest[1:]
        while frontier and rest.size:
            i = frontier.pop()
            hit = linked(i, rest)
            found = rest[hit]
            edges += [(i, int(j)) for j in found]
            frontier += found.tolist()
            rest = rest[~hit]
    return edges
