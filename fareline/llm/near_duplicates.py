"""Near-duplicate documents by b-bit MinHash.

A document is its set of distinct word shingles. Two documents are linked when the shared
shingles are at least `threshold` of all their shingles, and a group is everything that
links reach.

1. One pass over the texts gives each document the hash of its whole set, the minima of many
   hash functions over it, and of these only the lowest bits, packed into a few longs.
2. Documents with equal sets become one node.
3. Nodes that share a band of minima meet in a bucket. Each is compared with one node of the
   bucket, its hub, by counting equal bits, corrected for chance; the similar ones form loose
   families. Nodes unlike their hub are then compared with all of the bucket that could still
   be linked with them, so a family holds every pair that shares a bucket and could be linked.
4. Within a family the full sets decide. A large family is divided into random blocks, twice,
   so that its texts are sent twice however large it is. This joins most of what belongs
   together; only documents left outside the family's largest group then meet all others.

Groups too large for one task are compared as pairs of blocks, each a task of its own, which
return at most one link per document, never the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.blocks import LOWER, SubstringHash, mix, text_blocks, words
from fareline.llm.components import connected_components
from fareline.sources import written

#: Bands of minima and minima per band: a pair at similarity 0.8 shares no band once in 4e7.
BANDS, BAND_ROWS = 44, 5
#: Bits kept of each minimum.
BITS = 2
#: Least estimated similarity of a loose family's neighbours: six deviations below 0.8.
LOOSE = 0.58
#: By how much the estimates of two linked documents with a third can differ: 0.2 for what they
#: do not share and five deviations.
SPREAD = 0.36
#: A task compares blocks of about so many documents or shingles.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 2_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LANES = 64 // BITS
_LONGS = -(-BANDS * BAND_ROWS // _LANES)
#: The lowest bit of every lane.
_LANE_ENDS = int("".join("1".zfill(BITS) for _ in range(_LANES)), 2)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order.

    Words are runs without ASCII white space, with A-Z lower-cased. A text of fewer words
    than `size` has its whole word sequence as one shingle; one without words has none.
    """
    for _, data, bounds in text_blocks(texts):
        data = LOWER[data]
        starts, ends, before = words(data, bounds)
        word = SubstringHash(data).of(starts, ends)
        count = max(len(word) - size + 1, 0)
        joined = np.zeros(count, np.uint64)
        for i in range(size):
            joined = joined * _STEP + word[i : i + count]
        joined = mix(joined)
        for first, end in zip(before[:-1], before[1:], strict=True):
            if end - first >= size:
                yield np.unique(joined[first : end - size + 1])
            else:
                short = np.full(1, end - first, np.uint64)
                for i in range(first, end):
                    short = short * _STEP + word[i]
                yield mix(short)[: end - first]


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    n = BANDS * BAND_ROWS
    seeds = mix(np.arange(1, 2 * n + 1, dtype=np.uint64))
    factor, shift = (seeds[:n] | np.uint64(1)).astype(np.uint32)[:, None], seeds[n:].astype(np.uint32)[:, None]
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(n, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(folded), 256):
        values = factor * folded[i : i + 256]
        values += shift
        np.minimum(least, values.min(1), out=least)
    return least


def _set_id(shingles: np.ndarray) -> int:
    """A hash of a whole set of shingles."""
    total = np.bitwise_xor.reduce(shingles) ^ mix(np.array([shingles.sum() + np.uint64(len(shingles))]))[0]
    return int(total.astype(np.int64))


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    band_seed = mix(np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(32))
    place = np.arange(_LONGS * _LANES, dtype=np.uint64) % np.uint64(_LANES) * np.uint64(BITS)
    for batch in batches:
        set_ids, counts, bands, bits = [], [], [], []
        for shingles in shingle_sets(batch.column("text"), size):
            counts.append(len(shingles))
            if not len(shingles):
                set_ids.append(None)
                bands.append(None)
                bits.append(None)
                continue
            set_ids.append(_set_id(shingles))
            least = mix(_minima(shingles).astype(np.uint64) + np.uint64(1))
            key = band_seed.copy()
            for row in least.reshape(BANDS, BAND_ROWS).T:
                key = key * _STEP + row
            bands.append(mix(key).view(np.int64))
            lanes = np.zeros(_LONGS * _LANES, np.uint64)
            lanes[: len(least)] = least & np.uint64((1 << BITS) - 1)
            bits.append(np.bitwise_or.reduce((lanes << place).reshape(_LONGS, _LANES), axis=1).view(np.int64))
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(set_ids, pa.int64()), pa.array(bands, longs), pa.array(bits, longs)],
            ["doc_id", "n_shingles", "set_id", "bands", "bits"],
        )


def _estimate(a: str, b: str) -> F.Column:
    """Similarity of two packed signatures: the share of equal lanes, less those equal by chance."""
    differing = F.lit(0)
    for i in range(_LONGS):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        folded = x
        for shift in range(1, BITS):
            folded = folded.bitwiseOR(F.shiftrightunsigned(x, shift))
        differing = differing + F.bit_count(folded.bitwiseAND(F.lit(_LANE_ENDS)))
    chance = 0.5**BITS
    return (1 - differing / F.lit(BANDS * BAND_ROWS) - chance) / (1 - chance)


def _block_pairs(members: DataFrame, group: str) -> DataFrame:
    """(group, i, j, set_id): blocks in which every open member of a group meets all members.

    `members` has set_id, open, and the share of a block that the member fills. The blocks i
    hold the open members, the blocks j all of them.
    """
    sizes = members.groupBy(group).agg(
        F.ceil(F.sum(F.when(F.col("open"), F.col("share")))).alias("of_open"), F.ceil(F.sum("share")).alias("of_all")
    )
    block = F.xxhash64("set_id", F.lit("block"))
    met = F.transform(F.sequence(F.lit(0), F.col("of_open") - 1), lambda i: F.struct(i.alias("i"), F.pmod(block, "of_all").alias("j")))
    own = F.transform(F.sequence(F.lit(0), F.col("of_all") - 1), lambda j: F.struct(F.pmod(block, "of_open").alias("i"), j.alias("j")))
    places = F.when(F.col("open"), F.array_union(met, own)).otherwise(met)
    return members.join(sizes.where("of_open > 0"), group).select(group, "set_id", F.inline(places))


def _alike(table: pa.Table) -> pa.Table:
    """For each node of a block, the first one that it resembles, directly or through others."""
    ids = table.column("set_id").to_numpy()
    bits = table.column("bits").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), _LONGS)
    most = (1 - LOOSE) * (1 - 0.5**BITS) * BANDS * BAND_ROWS
    rows, columns = [], []
    for first in range(0, len(ids), 256):
        differing = np.zeros((len(bits[first : first + 256]), len(ids)), np.uint16)
        for lane in bits.T:
            x = lane[first : first + 256, None] ^ lane[None, :]
            folded = x.copy()
            for shift in range(1, BITS):
                folded |= x >> np.uint64(shift)
            differing += np.bitwise_count(folded & np.uint64(_LANE_ENDS))
        row, column = np.nonzero(differing <= most)
        rows.append(row + first)
        columns.append(column)
    root = _roots(len(ids), np.concatenate(rows), np.concatenate(columns))
    moved = root != np.arange(len(ids))
    return pa.table({"a": ids[moved], "b": ids[root[moved]]})


def _families(nodes: DataFrame) -> DataFrame:
    """(set_id, family) of the nodes that resemble another one."""
    members = nodes.select("set_id", F.explode("bands").alias("band"))
    # The member whose id, mixed with the bucket's key, is least: another one in each bucket.
    hubs = (
        members.groupBy("band")
        .agg(F.min(F.col("set_id").bitwiseXOR(F.col("band"))).alias("hub"), F.count("*").alias("n"))
        .where("n > 1")
        .select("band", F.col("hub").bitwiseXOR(F.col("band")).alias("hub"), "n")
    )
    # In a bucket of two, nobody is left to compare with.
    met = (
        members.join(hubs, "band")
        .where("set_id <> hub")
        .groupBy("set_id", "hub")
        .agg(F.collect_list(F.when(F.col("n") > 2, F.col("band"))).alias("bands"))
    )
    bits = nodes.select("set_id", "bits")
    compared = written(
        met.join(bits, "set_id")
        .join(bits.toDF("hub", "hub_bits"), "hub")
        .select("set_id", "hub", "bands", _estimate("bits", "hub_bits").alias("similarity")),
        "compared",
    )
    # Whoever is linked with a node unlike the hub is itself not very like the hub.
    left = compared.where(F.col("similarity") < LOOSE + SPREAD).select(
        F.explode("bands").alias("band"), "set_id", (F.col("similarity") < LOOSE).alias("open"), F.lit(1 / BLOCK_DOCS).alias("share")
    )
    unlike = left.groupBy("band").agg(F.count("*").alias("n"), F.max("open").alias("any")).where("n > 1 and any").select("band")
    places = _block_pairs(left.join(unlike, "band", "left_semi"), "band")
    more = places.join(bits, "set_id").groupBy("band", "i", "j").applyInArrow(_alike, "a long, b long")
    similar = compared.where(F.col("similarity") >= LOOSE).select("set_id", "hub").union(more)
    return connected_components(similar, "set_id", "hub").toDF("set_id", "family")


def _roots(n: int, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The first node that each of `n` nodes reaches over links given in both directions."""
    root = np.arange(n)
    while True:
        least = root.copy()
        np.minimum.at(least, rows, root[columns])
        least = np.minimum(least, least[least])
        if (least == root).all():
            return root
        root = least


def _linked(sets: list[np.ndarray], threshold: int) -> np.ndarray:
    """For each set, the first one it is linked with, directly or through others.

    The sizes of all intersections come from products of the matrix of sets and shingles,
    taken a slice of shingles at a time.
    """
    n, sizes = len(sets), np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(values := np.concatenate(sets), kind="stable")
    owner, values = owner[order], values[order]
    new = np.append(True, values[1:] != values[:-1])
    column, shared = np.cumsum(new) - 1, np.bincount(np.cumsum(new) - 1) > 1
    keep = shared[column]
    owner, column = owner[keep], (np.cumsum(shared) - 1)[column[keep]]
    common = np.zeros((n, n), np.float32)
    width = max(256, 8_000_000 // n)
    edges = np.searchsorted(column, np.arange(0, (column[-1] + 1 if len(column) else 0) + width, width))
    for k, (first, end) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if first < end:
            part = np.zeros((n, column[end - 1] - k * width + 1), np.float32)
            part[owner[first:end], column[first:end] - k * width] = 1
            common += part @ part.T
    links = 100 * common >= threshold * (sizes[:, None] + sizes[None, :] - common)
    return _roots(n, *np.nonzero(links))


def _confirm(size: int, threshold: int) -> Callable[[pa.Table], pa.Table]:
    def confirm(table: pa.Table) -> pa.Table:
        sets = list(shingle_sets(table.column("text").combine_chunks(), size))
        ids = table.column("set_id").to_numpy()
        # Rows that share a doc_id can have other texts.
        own = [k for k, shingles in enumerate(sets) if len(shingles) and _set_id(shingles) == ids[k]]
        sets, ids = [sets[k] for k in own], ids[own]
        if not own:
            return pa.table({"a": ids, "b": ids})
        root = _linked(sets, threshold)
        moved = root != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})

    return confirm


def near_duplicates(documents: DataFrame, shingle_words: int = 5, threshold: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `documents` (doc_id, text).

    `threshold` is the least share, in percent, of shared shingles among all shingles of two
    linked documents. `component_id` is the smallest doc_id of the group; `kept` marks the
    document that has it. Null, empty and blank texts have no shingles and are linked with
    nothing. Rows that repeat a doc_id are judged each by its own text. Other columns of
    `documents` are ignored; an empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = written(
        texts.mapInArrow(
            partial(_sketch, size=shingle_words),
            "doc_id long, n_shingles long, set_id long, bands array<long>, bits array<long>",
        ),
        "sketches",
    )
    sets = sketches.where("set_id is not null").groupBy("set_id")
    nodes = sets.agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first("bits").alias("bits"), F.max("n_shingles").alias("n_shingles"))
    nodes = written(nodes, "sets")
    families = written(_families(nodes), "families")

    share = F.greatest(F.lit(1 / BLOCK_DOCS), F.col("n_shingles") / BLOCK_SHINGLES)
    members = families.join(nodes, "set_id").select("set_id", "first_id", "family", share.alias("share"))
    blocks = members.groupBy("family").agg(F.ceil(F.sum("share")).alias("blocks"))

    def links(places: DataFrame) -> DataFrame:
        """Links between the members that `places` (set_id, family, i, j) puts together."""
        wanted = places.join(nodes.select("set_id", "first_id"), "set_id").join(texts, F.col("first_id") == texts.doc_id)
        return (
            wanted.select("set_id", "family", "i", "j", "text")
            .groupBy("family", "i", "j")
            .applyInArrow(_confirm(shingle_words, threshold), "a long, b long")
        )

    divisions = F.when(F.col("blocks") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    random = members.join(blocks, "family").select("set_id", "family", "blocks", F.explode(divisions).alias("i"))
    first = written(links(random.withColumn("j", F.pmod(F.xxhash64("set_id", "i"), "blocks"))), "links")
    groups = written(connected_components(first).toDF("set_id", "component"), "groups")

    # Families of one block are done. In the others, whoever is outside the largest group meets all.
    large = (
        members.join(blocks.where("blocks > 1"), "family")
        .join(groups, "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    largest = (
        large.groupBy("family", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("family")
        .agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    )
    outside = large.join(largest, "family").withColumn("open", F.col("component") != F.col("largest"))
    rest = links(_block_pairs(outside, "family"))
    groups = connected_components(groups.toDF("a", "b").union(rest)).toDF("set_id", "component")

    roots = nodes.select("set_id", "first_id").join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = roots.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_set = roots.join(least, "component").select("set_id", "component_id")
    return (
        sketches.select("doc_id", "n_shingles", "set_id")
        .join(of_set, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
