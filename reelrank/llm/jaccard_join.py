"""Exact Jaccard self-join of documents on word shingles by enumerated partitions.

Linked sets differ in few shingles.  For each band of set sizes the shingle
domain is cut into groups of parts, so many that at least one group sees no more
differences than it can leave out; every pair of that group's parts is a
signature, and linked sets share one.  Documents that share signatures form
candidate clusters.  In a large cluster, most sets meet through a common phrase
only; parity sketches, which never differ in more bits than the sets in shingles,
divide it into clusters of sets that may be linked.  Their sets are then compared
exactly, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components, star_forest
from reelrank.llm.shingles import distinct_shingles, mix, set_ids, slices
from reelrank.llm.storage import broadcast_if_small, stored

BLOCK_SETS = 400
BUCKET_SETS = 2000
BLOCK_SKETCHES = 8000
FILTER_BITS = 1 << 20
FEW_GROUPS = 8
#: Signatures or edges that a task holds before it combines them.
COMBINED_SIGNATURES = 250_000


def size_bands(percent: int) -> np.ndarray:
    """Last size of each band; sizes of linked sets lie in one band or neighbours."""
    last = [0]
    while last[-1] < 1 << 31:
        last.append((last[-1] + 1) * 100 // percent)
    return np.array(last[1:], dtype=np.int64)


def partition_plan(last_size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of groups, and of parts in each group, for bands that end at ``last_size``.

    Two parts of some group hold no difference between linked sets: up to three
    differences leave two of ``differences + 2`` parts alone, and with more there
    is a group that sees at most one and has three parts.
    """
    differences = 2 * last_size * (100 - percent) // (100 + percent)
    few = differences < 4
    return np.where(few, 1, differences // 2 + 1), np.where(few, differences + 2, 3)


def signatures(hashes: np.ndarray, bounds: np.ndarray, percent: int,
               bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of every set and the number of the set each belongs to.

    Two empty parts would be a signature that unrelated sets share.  A set that has
    two of four or five parts empty gives, in their place, itself and each version of
    it with as many shingles left out as linked sets may differ in.  Where a
    group of three parts has only one filled, that part and each version of it
    with one shingle left out are signatures instead; they meet wherever the
    group's differences are at most one.  A group without any shingle is passed
    over where there are ``FEW_GROUPS`` or more: it is one in thousands, and linked
    sets that agree in no other group are rarer still.
    """
    sizes = np.diff(bounds)
    own_band = np.searchsorted(bands, sizes)
    values, group_hash, part_hash = mix(hashes), hashes >> np.uint64(27), hashes
    found, owners = [], []
    for step in (0, 1):
        band = own_band + step
        groups, parts = partition_plan(bands[band], percent)
        groups = np.where(sizes > 0, groups, 0)
        cells = np.concatenate(([0], np.cumsum(groups * parts)))
        width = parts.astype(np.uint64)
        cell = (np.repeat(cells[:-1], sizes)
                + ((group_hash % np.repeat(np.maximum(groups, 1).astype(np.uint64), sizes))
                   * np.repeat(width, sizes)
                   + part_hash % np.repeat(width, sizes)).astype(np.int64))
        content = np.zeros(cells[-1], dtype=np.uint64)
        np.add.at(content, cell, values)
        filled = np.bincount(cell, minlength=cells[-1])
        for count in np.unique(parts[groups > 0]):
            chosen = np.flatnonzero((parts == count) & (groups > 0))
            owner = np.repeat(chosen, groups[chosen])
            ends = np.cumsum(groups[chosen])
            group = np.arange(len(owner)) - np.repeat(ends - groups[chosen], groups[chosen])
            first = cells[owner] + group * count
            salt = mix((band[owner] * (1 << 32) + group).astype(np.uint64))
            for number, (a, b) in enumerate(combinations(range(int(count)), 2)):
                told = filled[first + a] + filled[first + b] > 0
                found.append(mix(mix(content[first + a] + salt + np.uint64(number))
                                 + content[first + b])[told])
                owners.append(owner[told])
            if count > 3:
                part = filled[first[:, None] + np.arange(count)]
                for row in np.flatnonzero((part == 0).sum(axis=1) > 1):
                    own = values[bounds[owner[row]]:bounds[owner[row] + 1]].tolist()
                    rest = [(sum(own) - sum(left_out)) % (1 << 64) for size in range(min(int(count) - 1, len(own)))
                            for left_out in combinations(own, size)]
                    found.append(mix(np.array(rest, dtype=np.uint64) ^ mix(salt[row:row + 1] + np.uint64(99))))
                    owners.append(np.full(len(rest), owner[row]))
            if count == 3:
                part = filled[first[:, None] + np.arange(3)]
                lone = np.flatnonzero(part.max(axis=1) == part.sum(axis=1))
                rest = first[lone] + part[lone].argmax(axis=1)
                few = groups[owner] < FEW_GROUPS
                told = few[lone] | (filled[rest] > 0)
                found.append(mix(content[rest] ^ salt[lone])[told])
                owners.append(owner[lone][told])
                group_of = np.full(cells[-1], -1)
                group_of[rest] = lone
                member = np.flatnonzero(group_of[cell] >= 0)
                lone = group_of[cell[member]]
                told = few[lone] | (filled[cell[member]] > 1)
                member, lone = member[told], lone[told]
                found.append(mix((content[cell[member]] - values[member]) ^ salt[lone]))
                owners.append(owner[lone])
    if not found:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    return np.concatenate(found), np.concatenate(owners)


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Id, ``text_key``, ``n_shingles`` and ``set_id`` (null for an empty set) of each document."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column("text")):
                hashes, bounds = distinct_shingles(data, offsets, width)
                sizes = np.diff(bounds)
                yield pa.RecordBatch.from_arrays([
                    *(column.slice(first, len(sizes)) for column in batch.columns[:2]),
                    pa.array(sizes),
                    pa.array(set_ids(hashes, bounds).astype(np.int64), mask=sizes == 0)],
                    ["doc_id", "text_key", "n_shingles", "set_id"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, "
                 "n_shingles long, set_id long")


def signature_edges(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges between sets that share a signature, enough to connect all that do.

    Documents are taken by the thousand: these link their own sets at once and
    send each signature only once, so a signature that many documents share
    reaches the shuffle as a few rows.
    """
    bands = size_bands(percent)

    def combine(found: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(found)
        found, node = found[order], node[order]
        fresh = np.ones(len(found), dtype=bool)
        fresh[1:] = found[1:] != found[:-1]
        head = node[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
        linked = ~fresh & (node != head)
        child, parent = star_forest(node[linked], head[linked])
        shared = int(fresh.sum())
        together = np.argsort(node[fresh], kind="stable")  # repeats compress in the shuffle
        found, node = found[fresh][together], node[fresh][together]
        alone = mix(child.astype(np.uint64) ^ mix(parent.astype(np.uint64)))
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate((found, alone)).astype(np.int64)),
            pa.array(np.concatenate((node, child))),
            pa.array(np.concatenate((np.zeros(shared, dtype=np.int64), parent)),
                     mask=np.arange(shared + len(parent)) < shared)],
            ["signature", "node", "known_parent"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed, nodes, count = [], [], 0
        for batch in batches:
            for _, data, offsets in slices(batch.column("text")):
                hashes, bounds = distinct_shingles(data, offsets, width)
                found, owner = signatures(hashes, bounds, percent, bands)
                signed.append(found)
                nodes.append(set_ids(hashes, bounds)[owner].astype(np.int64))
                count += len(found)
                if count >= COMBINED_SIGNATURES:
                    yield combine(np.concatenate(signed), np.concatenate(nodes))
                    signed, nodes, count = [], [], 0
        if signed:
            yield combine(np.concatenate(signed), np.concatenate(nodes))

    signed = docs.select("text").mapInArrow(sign, "signature long, node long, known_parent long")
    first = F.min("node").over(Window.partitionBy("signature"))
    return (signed.select("node", F.coalesce("known_parent", first).alias("parent"))
            .where("node <> parent"))


def candidate_sets(docs: DataFrame, clusters: DataFrame, width: int) -> DataFrame:
    """Shingles (as bytes) of each set in ``clusters(node, cluster)``, once for each set.

    A bit filter of fixed size over the wanted ids keeps most other sets from
    leaving their task; the join after it is exact.
    """
    wanted = np.zeros(FILTER_BITS, dtype=bool)
    wanted[clusters.select(F.col("node").bitwiseAND(FILTER_BITS - 1).alias("bit")).distinct()
           .toPandas()["bit"].to_numpy(dtype=np.int64)] = True
    packed = np.packbits(wanted)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = np.unpackbits(packed).astype(bool)
        for batch in batches:
            for _, data, offsets in slices(batch.column("text")):
                hashes, bounds = distinct_shingles(data, offsets, width)
                ids = set_ids(hashes, bounds)
                _, first = np.unique(ids, return_index=True)
                first = first[keep[(ids[first] & np.uint64(FILTER_BITS - 1)).astype(np.int64)]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[first].astype(np.int64)),
                    pa.array([hashes[bounds[i]:bounds[i + 1]].tobytes() for i in first],
                             pa.binary())], ["node", "shingles"])

    return (docs.select("text").mapInArrow(pick, "node long, shingles binary")
            .join(broadcast_if_small(clusters), "node").dropDuplicates(["node"]))


def sketch_bits(last_size: np.ndarray, percent: int) -> np.ndarray:
    """Length of a band's sketches: unrelated sets differ in half of it, linked ones in a third at most."""
    differences = 2 * last_size * (100 - percent) // (100 + percent)
    return np.maximum(64, 2 ** np.ceil(np.log2(np.maximum(3 * differences, 1))).astype(np.int64))


def sketches(sets: DataFrame, percent: int) -> DataFrame:
    """Parity of the shingles in each of a number of cells, for both bands in which a set may be linked."""
    bands = size_bands(percent)
    bits = sketch_bits(bands, percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes, band = [], [], []
            for value in batch.column("shingles"):
                shingles = np.frombuffer(value.as_buffer(), dtype=np.uint64)
                own = int(np.searchsorted(bands, len(shingles)))
                for place in (own, own + 1):
                    cells = np.bincount((shingles % np.uint64(bits[place])).astype(np.int64), minlength=bits[place])
                    found.append(np.packbits(cells.astype(np.uint8) & 1).tobytes())
                    sizes.append(len(shingles))
                    band.append(place)
            twice = pa.array(np.repeat(np.arange(batch.num_rows), 2))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(twice), batch.column("cluster").take(twice), pa.array(band, pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(found, pa.binary())],
                ["node", "cluster", "band", "size", "sketch"])

    return sets.select("node", "cluster", "shingles").mapInArrow(
        run, "node long, cluster long, band long, size long, sketch binary")


def near_sketches(nodes: np.ndarray, sizes: np.ndarray, found: np.ndarray,
                  percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges between all nodes whose sizes and sketches (rows of words) allow a link."""
    order = np.argsort(sizes, kind="stable")
    nodes, sizes, found = nodes[order], sizes[order], found[order]
    reach = np.searchsorted(sizes, sizes * 100 // percent, side="right") - np.arange(len(sizes)) - 1
    left, right = [nodes[:0]], [nodes[:0]]
    row, step = np.flatnonzero(reach > 0), 1
    while len(row):
        differ = np.bitwise_count(found[row] ^ found[row + step]).sum(axis=1, dtype=np.int64)
        near = row[(100 + percent) * differ <= (100 - percent) * (sizes[row] + sizes[row + step])]
        left.append(nodes[near])
        right.append(nodes[near + step])
        step += 1
        row = row[reach[row] >= step]
        if sum(map(len, left)) > COMBINED_SIGNATURES:
            left, right = ([side] for side in star_forest(np.concatenate(left), np.concatenate(right)))
    return star_forest(np.concatenate(left), np.concatenate(right))


def divided_clusters(sets: DataFrame, percent: int) -> DataFrame:
    """Give the sets of large clusters smaller ones; a set that can have no link there is left out.

    Sketches meet band by band.  A band with more than ``BLOCK_SKETCHES`` of them is cut
    into parts, and every pair of parts is compared on its own.
    """
    sizes = sets.groupBy("cluster").agg(F.count("*").alias("members"))
    large = stored(sizes.where(F.col("members") > BLOCK_SETS).select("cluster"), "large-clusters")
    if large.isEmpty():
        return sets
    large = broadcast_if_small(large)
    drawn = stored(sketches(sets.join(large, "cluster", "left_semi"), percent), "sketches")
    held = stored(drawn.groupBy("cluster", "band").agg(
        F.ceil(F.count("*") / BLOCK_SKETCHES).cast("long").alias("parts")), "sketch-parts")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = (drawn.join(broadcast_if_small(held), ["cluster", "band"])
             .withColumn("part", F.pmod(F.xxhash64("node"), "parts")).withColumn("other", other)
             .select("node", "size", "sketch", "cluster", "band", F.least("part", "other").alias("low"),
                     F.greatest("part", "other").alias("high")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = np.frombuffer(b"".join(group["sketch"]), dtype=np.uint64).reshape(len(group), -1)
        node, parent = near_sketches(group["node"].to_numpy(), group["size"].to_numpy(), found, percent)
        return pd.DataFrame({"node": node, "parent": parent})

    merged = connected_components(dealt.groupBy("cluster", "band", "low", "high").applyInPandas(
        compare, "node long, parent long"))
    smaller = stored(merged.select("node", F.col("parent").alias("smaller")).union(
        merged.select("parent", "parent").distinct()), "smaller-clusters")
    within = sets.join(large, "cluster", "left_semi").join(broadcast_if_small(smaller), "node").withColumn(
        "cluster", F.col("smaller")).select(*sets.columns)
    return stored(sets.join(large, "cluster", "left_anti").select(*sets.columns).union(within), "divided")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs among a bounded number of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    owner, column = owner[shared], (np.cumsum(counts > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        member = np.zeros((len(sets), 4096), dtype=np.float32)
        member[owner[a:b], column[a:b] - low] = 1
        total += member @ member.T
    return total


def linked_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Links among the sets of each cluster: connecting edges and link counts.

    Takes ``sets(node, shingles, cluster, copies)``.  Small clusters are compared
    many to a task.  Larger ones are cut into parts and every pair of parts is
    compared on its own, so no task holds a whole large cluster.  Returns rows
    ``(node, parent, links)``: an edge, or a node's number of linked documents
    in one comparison where ``parent`` is null.
    """
    sizes = sets.groupBy("cluster").agg(F.count("*").alias("members"))
    buckets = max(1, sets.count() // BUCKET_SETS)
    parts = F.ceil(F.col("members") / BLOCK_SETS).cast("long")
    placed = sets.join(broadcast_if_small(stored(sizes, "cluster-sizes")), "cluster").withColumn(
        "part", F.pmod(F.xxhash64("node"), parts))
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    dealt = placed.withColumn("other", other).select(
        "node", "shingles", "copies", "cluster", "part",
        F.when(parts == 1, F.pmod("cluster", F.lit(buckets))).otherwise(F.col("cluster")).alias("bucket"),
        F.when(parts == 1, F.lit(-1)).otherwise(F.least("part", "other")).alias("low"),
        F.when(parts == 1, F.lit(-1)).otherwise(F.greatest("part", "other")).alias("high"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        across = group["low"].iloc[0] != group["high"].iloc[0]
        edges, links = [], []
        for _, cluster in group.groupby("cluster"):
            nodes = cluster["node"].to_numpy()
            members = [np.frombuffer(value, dtype=np.uint64) for value in cluster["shingles"]]
            size = np.array([len(values) for values in members])
            common = overlaps(members)
            linked = (100 + percent) * common >= percent * (size[:, None] + size[None, :])
            np.fill_diagonal(linked, False)
            if across:
                part = cluster["part"].to_numpy()
                linked &= part[:, None] != part[None, :]
            left, right = np.nonzero(linked)
            child, parent = star_forest(nodes[left], nodes[right])
            edges.append((child, parent))
            count = linked @ cluster["copies"].to_numpy()
            links.append((nodes[count > 0], count[count > 0]))
        node, value = (np.concatenate(column).astype(np.int64)
                       for column in zip(*edges, *links, strict=True))
        is_edge = np.arange(len(node)) < sum(len(child) for child, _ in edges)
        return pd.DataFrame({"node": node, "parent": pd.arrays.IntegerArray(value, ~is_edge),
                             "links": pd.arrays.IntegerArray(value, is_edge)})

    return dealt.groupBy("bucket", "low", "high").applyInPandas(
        compare, "node long, parent long, links long")


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Takes ``docs(doc_id, text, ...)``; other columns are ignored.  A set holds
    the distinct runs of ``width`` words (the whole text where it has fewer).
    Returns one row per document row: ``doc_id``, ``text_key``, ``n_shingles``,
    ``component_id`` (the smallest id that links lead to), ``n_links`` (the number of
    other documents linked directly) and ``group_id`` (a hash that names the
    component, null without words).  A null or wordless text has an
    empty set, no link and its own id as component; repeated rows are linked.
    """
    sets = stored(shingle_sets(docs, width), "shingle-sets")
    copies = sets.where("set_id is not null").groupBy("set_id").agg(F.count("*").alias("copies"))
    candidates = connected_components(signature_edges(docs, width, percent))
    clusters = (candidates.select("node", F.col("parent").alias("cluster"))
                .union(candidates.select("parent", "parent").distinct()))
    clusters = stored(clusters.join(copies, clusters["node"] == copies["set_id"]).drop("set_id"),
                      "clusters")
    candidates = divided_clusters(stored(candidate_sets(docs, clusters, width), "candidates"), percent)
    compared = stored(linked_pairs(candidates, percent), "links")
    merged = connected_components(compared.where("parent is not null").select("node", "parent"))
    links = compared.where("links is not null").groupBy("node").agg(F.sum("links").alias("links"))
    groups = (copies.join(links, copies["set_id"] == links["node"], "left").drop("node")
              .join(merged, copies["set_id"] == merged["node"], "left")
              .select(F.col("set_id").alias("linked_set"), F.coalesce("parent", "set_id").alias("group"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    named = stored(sets.join(groups, sets["set_id"] == groups["linked_set"], "left")
                   .drop("linked_set"), "grouped")
    lowest = (named.where("group is not null").groupBy("group")
              .agg(F.min("doc_id").alias("lowest_id")))
    return named.join(lowest, "group", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("lowest_id"))
        .alias("component_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.col("group").alias("group_id"))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group that ``link_documents`` finds.

    The one with the smallest id stays (null ids last, then by text hash).  All
    columns are returned; documents without words all stay.
    """
    linked = stored(link_documents(docs, width, percent), "linked")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    grouped = linked.where("n_shingles > 0").groupBy("group_id").agg(F.min(order).alias("kept"))
    kept = grouped.select("kept.doc_id", "kept.text_key").join(
        linked.groupBy("doc_id", "text_key").agg(F.count("*").alias("rows"))
        .select(F.col("doc_id").alias("same_id"), F.col("text_key").alias("same_text"), "rows"),
        F.col("doc_id").eqNullSafe(F.col("same_id")) & (F.col("text_key") == F.col("same_text")))
    wordless = linked.where("n_shingles = 0").select("doc_id", "text_key", F.lit(1).alias("rows")).distinct()
    chosen = stored(kept.select("doc_id", "text_key", "rows").union(wordless), "kept-documents").select(
        F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_text"), F.col("rows").alias("kept_rows"))
    found = docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["kept_id"])
                      & (F.xxhash64(docs["text"]) == chosen["kept_text"]))
    repeated = found.where("kept_rows > 1").dropDuplicates(["kept_id", "kept_text"])
    return found.where("kept_rows = 1").union(repeated).select(*[docs[name] for name in docs.columns])
