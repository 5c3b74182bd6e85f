"""Near-duplicate groups: SuperMinHash banding, exact verification and union-find grouping.

Equal shingle sets are joined first and stand for one text from then on.  In
every band bucket the members are compared with the member that shares most
buckets, usually the original of its copies.  Members that still belong to
different groups afterwards are compared with each other by their whole shingle
sets, so no link depends on the choice of a pivot.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.llm.minhash import band_keys, shingle_sets, signatures
from opsight.llm.tables import written
from opsight.llm.words import mix, text_slices

THRESHOLD = 0.75
_BLOCK = 2_000


def sketch(docs: DataFrame) -> DataFrame:
    """Shingle count, identity of the shingle set and band keys of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column("text")):
                values, bounds = shingle_sets(data, offsets)
                sums = np.zeros((2, len(values) + 1), np.uint64)
                np.cumsum(mix(values), out=sums[0, 1:])
                np.cumsum(mix(values ^ np.uint64(0x5DEECE66D)), out=sums[1, 1:])
                same = np.diff(sums[:, bounds], axis=1).view(np.int64)
                keys = band_keys(signatures(values, bounds))
                cuts = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(keys)), pa.array(np.diff(bounds), pa.int64()),
                     pa.array(same[0]), pa.array(same[1]),
                     pa.ListArray.from_arrays(cuts, pa.array(keys.reshape(-1).view(np.int64)))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, n_shingles long, set_a long, set_b long, bands array<long>")


def verify(pairs: DataFrame, texts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole shingle sets have at least ``threshold`` Jaccard similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column("text_a")):
                part = batch.slice(at, len(offsets) - 1)
                linked = []
                for to, other, bounds in text_slices(part.column("text_b"), max_bytes=1 << 40):
                    left, ends = shingle_sets(data, offsets)
                    right, stops = shingle_sets(other, bounds)
                    sizes = np.diff(ends), np.diff(stops)
                    row = np.concatenate([np.repeat(np.arange(len(n)), n) for n in sizes])
                    values = np.concatenate([left, right])
                    order = np.lexsort((values, row))
                    row, values = row[order], values[order]
                    twice = (row[1:] == row[:-1]) & (values[1:] == values[:-1])
                    common = np.bincount(row[1:][twice], minlength=len(part))
                    linked = common >= threshold * (sizes[0] + sizes[1] - common)
                yield part.select(["a", "b"]).filter(pa.array(linked))

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        run, pairs.select("a", "b").schema)


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every node of the edges ``a``, ``b``.

    Union-find as joins: every node hooks on to the neighbour that is first in a
    random order, edges follow, and the rest repeats until no edge is left.  A
    round removes a constant share of the nodes whatever the graph looks like.
    """
    def rank(name: str):
        return F.struct(F.xxhash64(name).alias("order"), F.col(name).alias("id"))

    hops = []
    while not edges.isEmpty():
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hop = written(both.groupBy("a").agg(F.min(rank("b")).alias("best"))
                      .select(F.col("a").alias("id"), F.least(rank("a"), "best")["id"].alias("to")), "hop")
        hops.append(hop)
        moved = (edges.join(hop.select(F.col("id").alias("a"), F.col("to").alias("new_a")), "a")
                 .join(hop.select(F.col("id").alias("b"), F.col("to").alias("new_b")), "b"))
        edges = written(moved.where("new_a != new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
                        .distinct(), "edges")
    if not hops:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = reduce(lambda at, hop: at.join(hop.select(F.col("id").alias("to"), F.col("to").alias("next")), "to", "left")
                   .select("id", F.coalesce("next", "to").alias("to")), hops[1:], hops[0])
    found = written(found, "roots")
    least = found.groupBy("to").agg(F.min("id").alias("component"))
    return found.join(least, "to").select("id", "component")


def _links_between_groups(members: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all near duplicates of different groups that share a bucket.

    Large buckets are compared in blocks, so a task never holds more than two
    blocks of members.  Groups that a block has linked count as one from then on.
    """
    placed = members.where("size > 2").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = (placed.groupBy("bucket", "size").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("bucket", F.ceil(F.col("size") / _BLOCK).cast("int").alias("blocks")))
    cells = (placed.join(mixed, "bucket").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("bucket", "id", "component", "own", F.least("own", "other").alias("i"),
                     F.greatest("own", "other").alias("j"))
             .join(texts.select(F.col("doc_id").alias("id"), "text"), "id"))

    def compare(block: pa.Table) -> pa.Table:
        ids, own = block["id"].to_numpy(), block["own"].to_numpy()
        _, group = np.unique(block["component"].to_numpy(), return_inverse=True)
        _, data, offsets = next(text_slices(block["text"].combine_chunks(), max_bytes=1 << 40))
        values, bounds = shingle_sets(data, offsets)
        _, values = np.unique(values, return_inverse=True)
        size, held = np.diff(bounds), np.zeros(len(values), bool)
        left, right = (np.flatnonzero(own == block[c][0].as_py()) for c in ("i", "j"))
        found = [(left[:0], left[:0])]
        for x in left[size[left] > 0]:
            y = right[group[right] != group[x]]
            y = y[np.minimum(size[y], size[x]) >= THRESHOLD * np.maximum(size[y], size[x])]
            if not len(y):
                continue
            start = np.cumsum(size[y]) - size[y]
            held[values[bounds[x] : bounds[x + 1]]] = True
            at = np.arange(size[y].sum()) + np.repeat(bounds[y] - start, size[y])
            common = np.add.reduceat(held[values[at]], start, dtype=np.int64)
            held[values[bounds[x] : bounds[x + 1]]] = False
            y = y[common >= THRESHOLD * (size[x] + size[y] - common)]
            joined, first = np.unique(group[y], return_index=True)
            group[np.isin(group, joined)] = group[x]
            found.append((np.full(len(first), x), y[first]))
        x, y = (ids[np.concatenate(side)] for side in zip(*found))
        return pa.table({"a": np.minimum(x, y), "b": np.maximum(x, y)})

    key = members.schema["id"].dataType.simpleString()
    return cells.groupBy("bucket", "i", "j").applyInArrow(compare, f"a {key}, b {key}")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Documents are linked when their sets of five-word shingles are at least 75%
    alike; a component is named by its smallest ``doc_id``, the one that is kept.
    Texts without words are linked with nothing.  Rows that repeat a ``doc_id``
    count as one document if their texts are linked.  Rows without a ``doc_id``
    are kept and have no component.
    """
    sketches = written(sketch(docs), "sketches")
    texts = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(
        F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
    texts = written(texts.select("set_a", "set_b", "first.*"), "texts")

    members = texts.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("id")).alias("same")).where("size > 1")
    # Bands that bring the same members together count as one bucket.
    crowded = crowded.groupBy("size", "same").agg(F.min("bucket").alias("bucket"), F.count(F.lit(1)).alias("times"))
    members = written(members.join(crowded.drop("same"), "bucket"), "members")
    shared = members.groupBy("id").agg(F.sum(F.col("size") * F.col("times")).alias("shared"))
    pivots = members.join(shared, "id").groupBy("bucket").agg(
        F.max(F.struct("shared", F.xxhash64("id"), "id"))["id"].alias("pivot"))
    pairs = members.join(pivots, "bucket").where("id != pivot").select(
        F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()

    # The candidates grow with the corpus, so this join shuffles at every size.
    candidates = members.select(F.col("id").alias("doc_id")).distinct().hint("merge")
    needed = docs.select("doc_id", "text").join(candidates, "doc_id", "left_semi")
    needed = written(needed.dropDuplicates(["doc_id"]), "needed")
    links = written(verify(pairs, needed), "links")
    links = links.unionByName(written(_links_between_groups(members, components(links), needed), "links"))
    groups = components(links)

    named = texts.select("set_a", "set_b", F.col("doc_id").alias("id")).join(groups, "id", "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("component"))
    found = sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
