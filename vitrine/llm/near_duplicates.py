"""Find near-duplicate texts by fast similarity sketching, banding and exact checks.

1. Every text becomes its set of word shingles. Equal sets share a key, so exact
   copies are one node from here on, however many there are.
2. A set is sketched in rounds. In each round every shingle falls into one
   coordinate with a random value; a coordinate keeps the lowest value of the
   earliest round that reached it. After as many rounds as there are coordinates
   each empty one is filled directly, so every coordinate is filled. Two sets
   agree in a coordinate with a probability of their similarity.
3. Sets that agree in a whole band of coordinates may be similar. The groups that
   such agreements connect are compared exactly on full sets.
4. Pairs above the threshold connect the final groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.common import cut_lineage, mix, row_key, unused_name, utf8
from vitrine.llm.components import connected_components

WORDS = 5
#: Coordinates of a sketch.
COORDINATES = 480
#: Highest chance that two sets just similar enough share no band.
MISSED = 3e-5
#: Shingles that one task compares with as many others.
BLOCK_SHINGLES = 1 << 17

_PLACE = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingles(text: bytes, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit keys of the runs of ``words`` words.

    Words are separated by ASCII white space, and A-Z count as a-z. A text with
    fewer words is one shingle; one without words has none.
    """
    found = text.lower().split()
    if not found:
        return np.empty(0, np.uint64)
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(keys))
    count = len(keys) - width + 1
    total = np.full(count, np.uint64(width))
    for place in range(width):
        total += keys[place : place + count] * _PLACE[place]
    return np.unique(mix(total))


def sketch(keys: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """A fast similarity sketch of a non-empty set of keys: ``size`` values, every one filled."""
    result = np.full(size, _EMPTY)
    rounds_at_once = max(1, int(size * (np.log(size) + 2) / len(keys)))
    for first in range(0, size, rounds_at_once):
        # A later round never replaces an earlier one, so several can be drawn together.
        rounds = np.arange(first, min(first + rounds_at_once, size), dtype=np.uint64)
        drawn = mix(keys[None, :] + (rounds[:, None] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        places = (drawn >> np.uint64(40)) % np.uint64(size)
        values = (rounds[:, None] << np.uint64(40)) | (drawn & np.uint64(0xFFFFFFFFFF))
        np.minimum.at(result, places.ravel().astype(np.int64), values.ravel())
        if not (result == _EMPTY).any():
            return result
    empty = np.flatnonzero(result == _EMPTY)
    drawn = mix(keys[None, :] + (empty[:, None].astype(np.uint64) + np.uint64(size + 1)) * np.uint64(0x9E3779B97F4A7C15))
    result[empty] = drawn.min(axis=1) | np.uint64(1 << 63)
    return result


def band_rows(percent: int) -> int:
    """The most coordinates a band may have, so that sets of this similarity are missed no more than :data:`MISSED`."""
    return next((r for r in range(COORDINATES, 1, -1) if (1 - (percent / 100) ** r) ** (COORDINATES // r) <= MISSED), 1)


def band_keys(values: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit key for each band of ``width`` coordinates of a sketch."""
    bands = len(values) // width
    rows = values[: bands * width].reshape(bands, width)
    return mix((rows * _PLACE[:width]).sum(axis=1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))


def _set_key(keys: np.ndarray) -> np.uint64:
    return mix(np.array([mix(keys + np.uint64(1)).sum(dtype=np.uint64) + np.uint64(len(keys))]))[0]


_SKETCHED = pa.struct([("n_shingles", pa.int64()), ("set_key", pa.int64()), ("bands", pa.list_(pa.int64()))])


def _sketched(texts: pa.Array, width: int) -> pa.Array:
    sizes, set_keys, bands = [], [], []
    for text in texts.to_pylist():
        keys = shingles(text.encode() if text else b"")
        sizes.append(len(keys))
        set_keys.append(_set_key(keys) if len(keys) else np.uint64(0))
        bands.append(band_keys(sketch(keys), width).view(np.int64) if len(keys) else None)
    return pa.StructArray.from_arrays(
        [
            pa.array(sizes, pa.int64()),
            pa.array(np.array(set_keys, np.uint64).view(np.int64)),
            pa.array(bands, pa.list_(pa.int64())),
        ],
        fields=list(_SKETCHED),
    )


def _shingle_bytes(texts: pa.Array) -> pa.Array:
    return pa.array([shingles(t).tobytes() for t in utf8(texts)], pa.binary())


def _alike(cell: list[dict], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect the similar sets of a cell; pairs that are connected already are skipped."""
    # Low blocks hold the small groups: once they are done, a large group is only compared with itself.
    cell.sort(key=lambda s: s["block"])
    sizes = np.array([len(s["keys"]) // 8 for s in cell])
    blocks = np.array([s["block"] for s in cell])
    ends = np.cumsum(sizes)
    _, ids = np.unique(np.concatenate([np.frombuffer(s["keys"], np.uint64) for s in cell]), return_inverse=True)
    # Sets of one block are compared only in the cell that holds no other block.
    mixed = blocks[0] != blocks[-1]
    group = np.unique([s["root"] for s in cell], return_inverse=True)[1]
    marked = np.zeros(ids.max() + 1, np.int32)
    for i in range(len(cell) - 1):
        others = group[i + 1 :] != group[i]
        if mixed:
            others &= blocks[i + 1 :] != blocks[i]
        if not others.any():
            continue
        own = ids[ends[i] - sizes[i] : ends[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[ids[ends[i] :]], ends[i:-1] - ends[i])
        marked[own] = 0
        for j in i + 1 + np.flatnonzero(others & (100 * shared >= percent * (sizes[i] + sizes[i + 1 :] - shared))):
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                yield cell[i]["set_key"], cell[j]["set_key"]


def _links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pairs = [*_alike(batch.column(0)[row].as_py(), percent)]
                a, b = ([p[side] for p in pairs] for side in (0, 1))
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return links


def _candidate_groups(sketched: DataFrame) -> DataFrame:
    """Groups of sets that bands connect: ``node`` (the set's key), ``component``."""
    banded = sketched.select(F.col("set_key").alias("a"), F.explode("bands").alias("band"))
    shared = (
        banded.groupBy(F.col("band").alias("_band"))
        .agg(F.min("a").alias("b"), F.max("a").alias("_other"))
        .where("b != _other")
        .select("_band", "b")
    )
    return connected_components(banded.join(shared, F.col("band") == F.col("_band")).select("a", "b"))


def _compare(sets: DataFrame, percent: int) -> DataFrame:
    """Links between the similar sets that meet in a cell: ``a``, ``b``.

    Every set has a ``block`` of its ``component`` and the blocks that this one
    ``meets``. Sets with the same ``root`` are connected already.
    """
    member = F.struct("set_key", "block", "root", "keys").alias("member")
    cells = (
        sets.select("component", member, "block", F.explode("meets").alias("other"))
        .groupBy("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .agg(F.collect_list("member").alias("cell"))
    )
    return cells.where(F.size("cell") > 1).select("cell").mapInArrow(_links(percent), "a long, b long")


def _blocks_for(shingle_count: Column) -> Column:
    return F.ceil(shingle_count / BLOCK_SHINGLES).cast("int")


def _drawn(blocks: str, seed: int) -> Column:
    """A random one of as many blocks."""
    return F.pmod(F.xxhash64("set_key", F.lit(seed)), F.col(blocks)).cast("int")


def _unconnected(members: DataFrame, found: DataFrame) -> DataFrame:
    """Deal sets into blocks so that only sets without a known connection meet.

    Sets connected to more than a block's worth of others have blocks of their
    own, which never meet each other; the rest of a candidate group shares the
    lowest blocks. A group that is connected as a whole has nothing left to meet.
    """
    rooted = members.join(found.select("node", F.col("component").alias("_root")), F.col("set_key") == F.col("node"), "left").select(
        "set_key", "component", "n_shingles", F.coalesce("_root", "set_key").alias("root")
    )
    party = F.when(F.col("size") > BLOCK_SHINGLES, F.col("_root")).alias("party")
    sizes = rooted.groupBy(F.col("component").alias("_group"), F.col("root").alias("_root")).agg(F.sum("n_shingles").alias("size"))
    parties = sizes.select("_group", "_root", "size", party)
    group = Window.partitionBy("_in")
    ranges = (
        parties.groupBy(F.col("_group").alias("_in"), F.col("party").alias("_party"))
        .agg(_blocks_for(F.sum("size")).alias("own"))
        .withColumn("next", F.sum("own").over(group.orderBy(F.asc_nulls_first("_party"))).cast("int"))
        .withColumn("all", F.sum("own").over(group).cast("int"))
    )
    first = F.col("next") - F.col("own")
    meets = F.filter(
        F.sequence(F.lit(0), F.col("all") - 1), lambda b: F.col("party").isNull() | (b < first) | (b >= F.col("next"))
    )
    return (
        rooted.join(parties, (F.col("component") == F.col("_group")) & (F.col("root") == F.col("_root")))
        .join(ranges, (F.col("component") == F.col("_in")) & F.col("party").eqNullSafe(F.col("_party")))
        .select(F.col("set_key").alias("_set"), "root", (first + _drawn("own", 3)).alias("block"), meets.alias("meets"))
        .where(F.size("meets") > 0)
    )


def _similar_groups(docs: DataFrame, candidates: DataFrame, chosen: DataFrame, percent: int) -> DataFrame:
    """The groups that similar sets of each candidate group form: ``node``, ``component``.

    A candidate group beyond :data:`BLOCK_SHINGLES` is dealt into random blocks
    twice, and each block is compared within itself. That connects a large group
    of copies in work proportional to its size. Only sets that are still apart
    then meet block by block, so no link is lost and no task holds a whole group.
    """
    members = candidates.join(chosen, F.col("node") == F.col("set_key")).select("set_key", "component", "row", "n_shingles")
    blocks = members.groupBy(F.col("component").alias("_group")).agg(_blocks_for(F.sum("n_shingles")).alias("blocks"))
    dealt = members.join(blocks, F.col("component") == F.col("_group"))
    sets = cut_lineage(
        docs.select(row_key().alias("_row"), "text")
        .join(dealt, F.col("_row") == F.col("row"))
        .select("component", "set_key", "n_shingles", "blocks", F.arrow_udf(_shingle_bytes, "binary")("text").alias("keys"))
        .dropDuplicates(["set_key"])
    )

    def within_blocks(part: DataFrame, seed: int) -> DataFrame:
        placed = part.withColumns({"root": F.col("set_key"), "block": _drawn("blocks", seed)})
        return _compare(placed.withColumn("meets", F.array("block")), percent)

    large = sets.where("blocks > 1")
    found = connected_components(within_blocks(sets, 1).union(within_blocks(large, 2)))
    if large.isEmpty():
        return found
    apart = _unconnected(large.select("set_key", "component", "n_shingles"), found)
    late = _compare(large.join(apart, F.col("set_key") == F.col("_set")), percent)
    return connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(late))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The near-duplicate group of each (doc_id, text) row.

    Returns ``doc_id``, ``row`` (a key of the row's ID and text), ``n_shingles``,
    ``set_key`` and, for the group, ``component_id`` (its smallest ID) and
    ``first_row`` (the row that holds it; the lowest key among equals).

    Rows belong together if a chain of pairs connects them in which the shared
    shingles are at least ``percent`` % of the pair's distinct ones. Null and empty texts,
    and those of white space only, form groups of their own ID. Null IDs count as larger
    than all others. Repeated rows fall into one group.
    """
    width = band_rows(percent)

    @F.arrow_udf("struct<n_shingles: long, set_key: long, bands: array<long>>")
    def sketched_text(texts: pa.Array) -> pa.Array:
        return _sketched(texts, width)

    sketched = cut_lineage(
        docs.select("doc_id", row_key().alias("row"), sketched_text("text").alias("s")).select("doc_id", "row", "s.*")
    )
    filled = sketched.where("n_shingles > 0")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row"))
    chosen = cut_lineage(
        filled.groupBy("set_key").agg(first.alias("first"), F.first("n_shingles").alias("n_shingles"))
        .select("set_key", "first", F.col("first.row").alias("row"), "n_shingles")
    )
    groups = _similar_groups(docs, _candidate_groups(filled), chosen, percent)
    linked = groups.join(chosen, F.col("node") == F.col("set_key")).select("node", "component", "first")
    firsts = linked.groupBy(F.col("component").alias("_group")).agg(F.min("first").alias("group_first"))
    regrouped = linked.join(firsts, F.col("component") == F.col("_group")).select("node", "group_first")
    # Stored, so that the join below shuffles both of its sides and Spark can split a set with many copies.
    resolved = cut_lineage(
        chosen.join(regrouped, F.col("set_key") == F.col("node"), "left")
        .select(F.col("set_key").alias("_set"), F.coalesce("group_first", "first").alias("first"))
    )
    return sketched.join(resolved, (F.col("set_key") == F.col("_set")) & (F.col("n_shingles") > 0), "left").select(
        "doc_id",
        "row",
        "n_shingles",
        "set_key",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        F.coalesce("first.row", "row").alias("first_row"),
    )


def keep_one_of_each(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    Stays the one with the smallest ID. Texts without words are no duplicates
    of each other, but of fully repeated rows only one stays.
    """
    kept = near_duplicates(docs, percent).where("row = first_row").select(F.col("row").alias("_kept")).distinct()
    row = unused_name(docs, "_row")
    kept = kept.withColumnRenamed("_kept", unused_name(docs, "_kept"))
    return (
        docs.withColumn(row, row_key())
        .join(kept, F.col(row) == kept[kept.columns[0]])
        .dropDuplicates([row])
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
