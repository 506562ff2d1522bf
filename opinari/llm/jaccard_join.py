"""Exact join of documents whose sets of word n-grams are nearly equal.

A document's n-grams are ordered rare first, by how often the rarest of their words occurs
in all documents. Two sets that are similar enough share one of their first few n-grams, so
only documents that share one there are compared (prefix filter). Sizes (length filter),
the places of the shared n-gram (positional filter) and a bitmap of all n-grams that bounds
the number of differences (suffix filter) rule out most pairs; a bitmap as large as the set
rules out most pairs of long texts. The others are verified on their texts, once per pair.

Groups of near copies would give pairs without end. So equal sets count as one, and a
group's first candidates are only a tree that spans those not ruled out. What is verified
becomes components, and then every remaining pair between two components is verified.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinari.llm.components import connected_components
from opinari.llm.textbytes import WHITE_SPACE, flat, mix, slices, text_rows, words
from opinari.session import saved, shared_folder

#: Documents that share an n-gram are compared in blocks of about this many.
BLOCK = 1000
#: So many documents to fetch are sent to all tasks (about 30 bytes each); more are joined.
BROADCAST_ROWS = 300_000
#: Pairs compared at a time, which bounds a task's memory.
PAIRS = 100_000
#: Texts that are compared with one copy of another.
PARTNERS = 64
#: 64-bit parts of the bitmap of a set.
BITMAP = 8


def word_counts(texts: DataFrame) -> np.ndarray:
    """How often words occur in all texts, by the first 16 bits of their hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in slices(batches):
            h, _ = words(*flat(batch.column("text")), WHITE_SPACE)
            total += np.bincount((h >> np.uint64(48)).astype(np.int64), minlength=1 << 16)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bin", "n"])

    out = np.zeros(1 << 16, np.int64)
    for r in texts.select("text").mapInArrow(count, "bin long, n long").groupBy("bin").agg(
            F.sum("n").alias("n")).collect():
        out[r.bin] = r.n
    return out


def ngram_sets(h: np.ndarray, ends: np.ndarray, n: int, counts: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams as 64-bit values that sort rare first, and where each
    text's begin. A text of fewer than n words has one, of all its words."""
    sizes = np.diff(ends)
    rarity = (8 * np.log2(counts[(h >> np.uint64(48)).astype(np.int64)] + 1)).astype(np.uint64)
    length = np.minimum(sizes, n)
    many = np.where(sizes > 0, sizes - length + 1, 0)
    doc = np.repeat(np.arange(len(sizes)), many)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many) + ends[:-1][doc]
    value, rarest = np.full(len(doc), n, np.uint64), np.full(len(doc), 255, np.uint64)
    for k in range(n):
        inside = k < length[doc]
        place = np.minimum(at + k, max(len(h) - 1, 0))
        value = np.where(inside, mix(value * np.uint64(0xA0761D6478BD642F) + h[place]), value)
        rarest = np.where(inside, np.minimum(rarest, rarity[place]), rarest)
    value = rarest << np.uint64(56) | value >> np.uint64(8)
    order = np.lexsort((value, doc))
    doc, value = doc[order], value[order]
    new = np.r_[True, (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])][:len(doc)]
    return value[new], np.searchsorted(doc[new], np.arange(len(sizes) + 1))


def sketches(grams: np.ndarray, ends: np.ndarray, parts: int = BITMAP
             ) -> tuple[np.ndarray, list[bytes]]:
    """A 64-bit hash of each set, and its bitmap of ``parts`` 64-bit parts: a bit says whether
    an odd number of the set's n-grams fall on it."""
    sizes = np.diff(ends)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    spread = mix(grams * np.uint64(0x9E3779B97F4A7C15))
    sums = np.r_[np.uint64(0), np.cumsum(spread, dtype=np.uint64)]
    node = mix(sums[ends[1:]] - sums[ends[:-1]] + sizes.astype(np.uint64)).view(np.int64)
    bitmaps, width = [], 64 * parts
    for a in range(0, len(sizes), 1024):  # rows at a time, for their bits' sake
        b = min(a + 1024, len(sizes))
        bit = ((spread[ends[a]:ends[b]] >> np.uint64(40)) % np.uint64(width)).astype(np.int64)
        odd = np.bincount((doc[ends[a]:ends[b]] - a) * width + bit, minlength=(b - a) * width) & 1
        packed = np.packbits(odd.astype(np.uint8)).tobytes()
        bitmaps += [packed[i:i + 8 * parts] for i in range(0, len(packed), 8 * parts)]
    return node, bitmaps


def wide_bitmaps(grams: np.ndarray, ends: np.ndarray, parts: int = BITMAP) -> list[bytes | None]:
    """A bitmap of at least a bit per n-gram for each set that is too large for ``parts`` 64-bit
    parts; its number of bits is a power of two."""
    spread, out = mix(grams * np.uint64(0x9E3779B97F4A7C15)), []
    for a, b in zip(ends.tolist(), ends[1:].tolist()):
        width = 1 << min((b - a - 1).bit_length(), 24)
        bit = ((spread[a:b] >> np.uint64(40)) % np.uint64(width)).astype(np.int64)
        out.append(np.packbits((np.bincount(bit, minlength=width) & 1).astype(np.uint8)).tobytes()
                   if b - a > 64 * parts else None)
    return out


def differences(left: pa.Array, right: pa.Array) -> pa.Array:
    """How many bits differ in each pair of wide bitmaps, the larger one folded to the other's
    size; null if one is missing."""
    def apart(x: bytes | None, y: bytes | None) -> int | None:
        if x is None or y is None:
            return None
        small, large = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
        return int(np.bitwise_count(small ^ np.bitwise_xor.reduce(large.reshape(-1, len(small)))).sum())

    return pa.array([apart(x, y) for x, y in zip(left.to_pylist(), right.to_pylist())], pa.int64())


def _profiles(texts: DataFrame, n: int, percent: int, counts: np.ndarray) -> DataFrame:
    """Per row its set's size, its set's hash as ``node``, bitmap and first n-grams."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams, ends = ngram_sets(*words(*flat(batch.column("text")), WHITE_SPACE), n, counts)
            sizes = np.diff(ends)
            doc = np.repeat(np.arange(len(sizes)), sizes)
            node, bitmaps = sketches(grams, ends)
            first = np.where(sizes > 0, sizes - -(-sizes * percent // 100) + 1, 0)
            kept = np.arange(len(grams)) - ends[:-1][doc] < first[doc]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("text_hash"), pa.array(sizes.astype(np.int64)),
                pa.array(node, mask=sizes == 0), pa.array(bitmaps, pa.binary()),
                pa.array(wide_bitmaps(grams, ends), pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(first)].astype(np.int32)),
                                         pa.array(grams[kept].view(np.int64)))],
                ["id", "text_hash", "n", "node", "bits", "wide", "grams"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(profile, f"id {kind}, text_hash long, n long, node long, "
                                     "bits binary, wide binary, grams array<long>")


def _candidates(members: DataFrame, percent: int, tree: bool) -> DataFrame:
    """Pairs of nodes in different components that share a first n-gram and aren't ruled out.

    ``members``: gram, n_members, node, component, n, place, bits. With ``tree``, each
    group gives only links that span its pairs.
    """
    blocks = F.ceil(F.col("n_members") / BLOCK).cast("long")
    rows = (members.withColumn("own", F.pmod(F.xxhash64("node"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .select("gram", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                    "node", "component", "n", "place", "bits"))

    def pairs(t: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        node, component, n, place = (t.column(c).to_numpy() for c in
                                     ("node", "component", "n", "place"))
        bits = np.frombuffer(b"".join(t.column("bits").to_pylist()), np.uint64).reshape(len(node), -1)
        keys = np.stack([t.column(c).to_numpy() for c in ("gram", "low", "high")])
        edges = np.r_[0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, len(node)]
        sizes = np.diff(edges)
        left, right = [], []

        def alike(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            both = n[i] + n[j]
            least = -(-percent * both // (100 + percent))  # n-grams that they have to share
            most = np.minimum(place[i], place[j]) + np.minimum(n[i] - place[i], n[j] - place[j])
            ok = ((component[i] != component[j]) & (np.minimum(n[i], n[j]) >= least)
                  & (most >= least))
            where = np.flatnonzero(ok)
            apart = np.bitwise_count(bits[i[where]] ^ bits[j[where]]).sum(axis=1, dtype=np.int64)
            ok[where] = apart <= both[where] - 2 * least[where]
            return ok

        two = edges[:-1][sizes == 2]
        ok = alike(two, two + 1)
        left.append(two[ok])
        right.append(two[ok] + 1)
        for g in np.flatnonzero(sizes > 2):
            a, b = edges[g], edges[g + 1]
            if (component[a:b] == component[a]).all():
                continue
            i, j = np.triu_indices(b - a, 1)
            ok = np.concatenate([alike(i[k:k + PAIRS] + a, j[k:k + PAIRS] + a)
                                 for k in range(0, len(i), PAIRS)])
            i, j = i[ok], j[ok]
            if tree and len(i) >= b - a:
                i, j = _spanning(i, j, b - a)
            left.append(i + a)
            right.append(j + a)
        i, j = np.concatenate(left), np.concatenate(right)
        return np.minimum(node[i], node[j]), np.maximum(node[i], node[j])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            # The last group may go on in the next batch.
            last = [table.column(c)[-1] for c in ("gram", "low", "high")]
            cut = table.num_rows
            while cut and [table.column(c)[cut - 1] for c in ("gram", "low", "high")] == last:
                cut -= 1
            rest = table.slice(cut)
            if cut:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in pairs(table.slice(0, cut))], ["a", "b"])
        if rest is not None:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in pairs(rest)], ["a", "b"])

    return (rows.repartition("gram", "low", "high").sortWithinPartitions("gram", "low", "high")
            .mapInArrow(compare, "a long, b long").distinct())


def _spanning(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the pairs (i, j) of 0 to n - 1 connect, those with most
    partners first."""
    linked = np.zeros((n, n), bool)
    linked[i, j] = linked[j, i] = True
    new = np.ones(n, bool)
    out = []
    for start in np.argsort(-linked.sum(axis=1), kind="stable"):
        todo = [start] if new[start] else []
        new[start] = False
        for at in todo:
            found = np.flatnonzero(linked[at] & new)
            new[found] = False
            out.append(np.c_[np.full(len(found), at), found])
            todo += found.tolist()
    out = np.concatenate(out)
    return out[:, 0], out[:, 1]


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs without those that their sets' wide bitmaps rule out."""
    wide = sets.where("wide IS NOT NULL")
    for side in ("a", "b"):
        pairs = pairs.join(wide.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"),
                                       F.col("wide").alias(f"wide_{side}")), side, "left")
    both = F.col("n_a") + F.col("n_b")
    most = both - 2 * F.ceil(percent * both / (100 + percent))
    apart = F.arrow_udf(differences, "long")("wide_a", "wide_b")
    return pairs.where(F.coalesce(apart <= most, F.lit(True))).select("a", "b")


def _verified(pairs: DataFrame, texts_of: Callable[[DataFrame], DataFrame], n: int,
              percent: int) -> DataFrame:
    """The pairs with whether their texts' sets are similar enough.

    Each text b is sent to its partner a, whose own text goes there once for about
    PARTNERS pairs. So texts move once per pair at most, compressed.
    """
    partners = pairs.groupBy("a").agg(F.ceil(F.count("*") / PARTNERS).alias("parts"))
    pairs = pairs.join(partners, "a").withColumn("part", F.pmod(F.xxhash64("b"), F.col("parts")))
    sent = pairs.select("a", "part", F.col("b").alias("node")).union(
        pairs.select("a", "part", F.col("a").alias("node")).distinct())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(x or "").encode() for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("a", "part", "node")), pa.array(map(len, texts), pa.int64()),
                 pa.array([pa.compress(x, "zstd", asbytes=True) for x in texts], pa.binary())],
                ["a", "part", "node", "size", "packed"])

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [pa.decompress(x, n, "zstd", asbytes=True).decode() for x, n in zip(
                batch.column("packed").to_pylist(), batch.column("size").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("a", "part", "node")), pa.array(texts, pa.string())],
                ["a", "part", "node", "text"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat_counts = np.zeros(1 << 16, np.int64)
        place, own = None, np.zeros(0, np.uint64)
        for batch in slices(unpacked(batches)):
            grams, ends = ngram_sets(*words(*flat(batch.column("text")), WHITE_SPACE), n, flat_counts)
            left, right, alike = [], [], []
            for k, (a, part, node) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("a", "part", "node")))):
                found = grams[ends[k]:ends[k + 1]]
                if node == a:
                    place, own = (a, part), found
                    continue
                if place != (a, part):
                    raise ValueError("a text to compare with is missing")
                shared = len(np.intersect1d(own, found, assume_unique=True))
                left.append(a)
                right.append(node)
                alike.append(100 * shared >= percent * (len(own) + len(found) - shared))
            yield pa.RecordBatch.from_arrays(
                [pa.array(left, pa.int64()), pa.array(right, pa.int64()), pa.array(alike, pa.bool_())],
                ["a", "b", "alike"])

    return saved(texts_of(sent).select("a", "part", "node", "text")
                 .mapInArrow(packed, "a long, part long, node long, size long, packed binary")
                 .repartition("a", "part")
                 .sortWithinPartitions("a", "part", F.col("node") != F.col("a"))
                 .mapInArrow(compare, "a long, b long, alike boolean"))


def linked_sets(keys: DataFrame, sets: DataFrame, texts_of: Callable[[DataFrame], DataFrame],
                n: int, percent: int) -> DataFrame:
    """Components (node, component) of sets that share a key and are similar enough.

    ``keys``: node, place (of the key in its set) and gram (the key), each node's once.
    ``sets``: each node once, with n (its set's size), bits (its bitmap) and wide (its wide
    one or null). ``texts_of`` adds their texts to rows with a node.
    """
    members = saved(keys.withColumn("n_members", F.count("*").over(Window.partitionBy("gram")))
                    .where("n_members > 1"))
    bitmaps = sets.select("node", "n", "bits")
    start = members.withColumn("component", F.col("node"))
    pairs = saved(_plausible(_candidates(start.join(bitmaps, "node"), percent, tree=True), sets, percent))
    links = _verified(pairs, texts_of, n, percent)
    parts = connected_components(links.where("alike"))

    placed = members.join(parts, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    mixed = placed.groupBy("gram").agg(F.min("component").alias("x"), F.max("component").alias("y")
                                       ).where("x != y").select("gram")
    pairs = _candidates(placed.join(mixed, "gram").join(bitmaps, "node"), percent, tree=False)
    pairs = saved(_plausible(pairs.join(links, ["a", "b"], "left_anti"), sets, percent))
    links = links.union(_verified(pairs, texts_of, n, percent))
    return connected_components(links.where("alike"))


def texts_at(places: DataFrame, texts: DataFrame) -> DataFrame:
    """``places`` (with id and text_hash) and the texts there."""
    places = saved(places)
    if places.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)
    own = texts.select(F.col("id").alias("own"), F.col("text_hash").alias("own_hash"), "text")
    return own.join(places, F.col("id").eqNullSafe(F.col("own"))
                    & (F.col("text_hash") == F.col("own_hash")))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` per cent.

    A document's set is its distinct n-grams of words between ASCII white space, A-Z in
    lower case; with fewer than n words, all of them as one. Columns: ``id_col``,
    ``n_shingles`` (its size) and ``component_id``, the smallest id that links reach. Texts
    without words have no n-grams and link to nothing, as do null ones. Repeated rows link to
    each other; a null id is never the smallest unless alone. Other columns are dropped; an
    empty table gives no rows.
    """
    shared_folder(docs.sparkSession)
    texts = text_rows(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    profiles = saved(_profiles(texts, n, percent, word_counts(texts)))
    # Equal sets count as one from here on, however many there are.
    sets = saved(profiles.where("n > 0").dropDuplicates(["node"]))

    def texts_of(rows: DataFrame) -> DataFrame:
        return texts_at(rows.join(sets.select("node", "id", "text_hash"), "node"), texts)

    keys = sets.select("node", F.posexplode("grams").alias("place", "gram"))
    parts = linked_sets(keys, sets.select("node", "n", "bits", "wide"), texts_of, n, percent)
    rows = profiles.select("id", "n", "node").join(parts, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    # Written first, so that Spark can split the join's share of a large group.
    smallest = saved(rows.where("n > 0").groupBy("component")
                     .agg(F.min("id").alias("component_id"), F.count("*").alias("size"))
                     .where("size > 1").drop("size"))
    return rows.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))
