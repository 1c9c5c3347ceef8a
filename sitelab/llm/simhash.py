"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelab.llm.components import connected_components, stored
from sitelab.llm.texts import keyed, map_batches, map_texts, table, text_key, whole_groups

SEED = 42
#: Fingerprints searched at once in a task; a group that shares its leading bits is never cut.
RUN_ROWS = 1 << 17
#: Bits that one level of the index adds; a node has at most 2 ** LEVEL_BITS children.
LEVEL_BITS, LEVELS = 12, 3


def simhashes(texts: list[str], shingle: int) -> np.ndarray:
    """The 64-bit fingerprint of each text over its shingles of ``shingle`` words.

    Words are split at ASCII white space, with A-Z in lower case.  A bit is set
    if it is set in over half of the shingles' hashes.
    """
    hashed, sizes = [], []
    digest = xxhash.xxh64_digest
    for text in texts:
        words = text.encode().lower().split()
        if not words:
            sizes.append(0)
            continue
        line = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends[:-1].tolist()][:max(1, len(words) - shingle + 1)]
        ends = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
        hashed += [digest(line[a:b], SEED) for a, b in zip(starts, ends)]
        sizes.append(len(starts))
    out = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        ones = bit_counts(np.frombuffer(b"".join(hashed), ">u8").astype(np.uint64), np.array(sizes)[full])
        out[full] = np.packbits(ones * 2 > np.array(sizes)[full, None], axis=1, bitorder="little").view("<u8").ravel()
    return out


def bit_counts(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How often each of the 64 bits is set in consecutive groups of hashes of the given ``sizes``.

    The eight bytes of a number count one bit each, over at most 255 hashes.
    """
    blocks = (sizes + 254) // 255
    group = np.cumsum(blocks) - blocks
    nth = np.arange(blocks.sum()) - np.repeat(group, blocks)
    starts = np.repeat(np.cumsum(sizes) - sizes, blocks) + 255 * nth
    counts = np.empty((len(sizes), 8, 8), np.int32)
    for bit in range(8):
        lanes = np.add.reduceat(hashes >> np.uint64(bit) & np.uint64(0x0101010101010101), starts)
        counts[:, :, bit] = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8), group, axis=0,
                                            dtype=np.int32)
    return counts.reshape(-1, 64)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each value in Gray order, in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def arrangements(fingerprints: np.ndarray) -> np.ndarray:
    """Each fingerprint with its bits in 16 orders, one row per order.

    Of four blocks of 16 bits, two fingerprints with at most three differing
    bits share one, and of four blocks of 12 bits in the other 48 they share
    another.  Each order puts one such choice of 28 bits first.
    """
    rows = []
    for block in range(4):
        turned = np.bitwise_or(fingerprints << np.uint64(16 * block),
                               fingerprints >> np.uint64((64 - 16 * block) % 64) if block else np.uint64(0))
        head, rest = turned & np.uint64(0xFFFF << 48), turned & np.uint64((1 << 48) - 1)
        for part in range(4):
            left, right = np.uint64(12 * part), np.uint64(48 - 12 * part)
            rows.append(head | (rest << left & np.uint64((1 << 48) - 1)) | rest >> right)
    return np.array(rows)


def restored(arranged: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The fingerprints that :func:`arrangements` put in the given orders."""
    part, block = np.uint64(12) * (order % np.uint64(4)), np.uint64(16) * (order // np.uint64(4))
    head, rest = arranged & np.uint64(0xFFFF << 48), arranged & np.uint64((1 << 48) - 1)
    turned = head | rest >> part | (rest << (np.uint64(48) - part) & np.uint64((1 << 48) - 1))
    return np.where(block == 0, turned, turned >> block | turned << (np.uint64(64) - block) % np.uint64(64))


class GrayIndex:
    """A tree over fingerprints in Gray order whose nodes hold the bits that all fingerprints below share."""

    def __init__(self, order: np.ndarray, patterns: np.ndarray):
        """``order`` and ``patterns``, distinct and sorted by order and Gray rank."""
        self.count = len(patterns)
        self.children: list[np.ndarray] = []  # per level: where each node's children start, and the end
        self.bits: list[np.ndarray] = []  # per level below the roots: the bits each node adds
        starts = []
        for level in range(LEVELS + 1):
            prefix = patterns >> np.uint64(LEVEL_BITS * (LEVELS - level))
            new = np.append(True, (prefix[1:] != prefix[:-1]) | (order[1:] != order[:-1]))
            starts.append(np.flatnonzero(new))
            if level:
                self.bits.append((prefix[starts[-1]] & np.uint64((1 << LEVEL_BITS) - 1)).astype(np.int32))
                self.children.append(np.append(np.searchsorted(starts[-1], starts[-2]), len(starts[-1])))

    def links(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of fingerprints at most ``distance`` bits apart, in blocks; each pair once."""
        roots = np.arange(len(self.children[0]) - 1)
        roots = roots[self._sizes() > 1]
        yield from self._below(0, roots, roots, np.zeros(len(roots), np.int32), distance)

    def _sizes(self) -> np.ndarray:
        """The number of fingerprints below each root."""
        ends = self.children[0]
        for level in self.children[1:]:
            ends = level[ends]
        return np.diff(ends)

    def _below(self, level: int, a: np.ndarray, b: np.ndarray, apart: np.ndarray, distance: int):
        """Descend from pairs of nodes; a pair whose shared bits differ too much is left with all below it."""
        if level == LEVELS:
            differ = a != b
            if differ.any():
                yield a[differ], b[differ]
            return
        start = self.children[level]
        wide = start[b + 1] - start[b]
        pairs = (start[a + 1] - start[a]) * wide
        ends = np.cumsum(pairs)
        at = 0
        while at < len(a):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + (1 << 20), "right")))
            own = np.repeat(np.arange(at, to), pairs[at:to])
            nth = np.arange(len(own)) - (ends - pairs)[own] + (ends[at - 1] if at else 0)
            i, j = start[a[own]] + nth // wide[own], start[b[own]] + nth % wide[own]
            total = apart[own] + np.bitwise_count(self.bits[level][i] ^ self.bits[level][j])
            near = (total <= distance) & ((i <= j) | (a[own] != b[own]))
            yield from self._below(level + 1, i[near], j[near], total[near], distance)
            at = to


def merged(count: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest member of each of ``count`` items' groups under the links."""
    label = np.arange(count)
    for a, b in links:
        while True:
            x, y = label[a], label[b]
            differ = x != y
            if not differ.any():
                break
            a, b, x, y = a[differ], b[differ], x[differ], y[differ]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label[label] != label).any():
                label = label[label]
    return label


def near_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``fingerprint`` at most ``distance`` (0 to 3) bits apart.

    Every fingerprint goes to 16 groups by 28 of its bits, so two near ones
    meet in at least one.  Tasks search their groups through a Gray-order index
    and return a tree for each set of connected fingerprints, never all pairs.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be 0 to 3")

    def arrange(batches):
        for batch in batches:
            rows = arrangements(batch.column(0).to_numpy().view(np.uint64))
            order = np.repeat(np.arange(16, dtype=np.int64), rows.shape[1])
            yield pa.RecordBatch.from_pydict({"arrangement": order, "rank": gray_rank(rows.ravel()).view(np.int64)})

    def search(batches):
        for rows in whole_groups(batches, ("arrangement", "group"), RUN_ROWS):
            yield _linked(rows["arrangement"].to_numpy().astype(np.uint64), rows["rank"].to_numpy().view(np.uint64))

    def _linked(order: np.ndarray, rank: np.ndarray) -> pa.RecordBatch:
        patterns = rank ^ (rank >> np.uint64(1))
        label = merged(len(order), GrayIndex(order, patterns).links(distance))
        joined = np.flatnonzero(label != np.arange(len(label)))
        whole = restored(patterns, order).view(np.int64)
        return pa.RecordBatch.from_pydict({"a": whole[joined], "b": whole[label[joined]]})

    groups = map_batches(fingerprints.select("fingerprint"), arrange, "arrangement long, rank long")
    groups = (groups.withColumn("group", F.shiftrightunsigned("rank", 36)).repartition("arrangement", "group")
              .sortWithinPartitions("arrangement", "group", F.shiftrightunsigned("rank", 1), "rank"))
    return map_batches(groups, search, "a long, b long").distinct()


def fingerprinted(docs: DataFrame, shingle: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns of ``keep`` and the ``fingerprint`` of every document, stored."""
    def work(texts: list[str], _: pa.RecordBatch) -> dict:
        return {"fingerprint": simhashes(texts, shingle).view(np.int64)}

    return stored(map_texts(docs, work, "fingerprint long", keep), "fingerprints")


def rooted(marked: DataFrame, first: Column, distance: int) -> DataFrame:
    """Every distinct ``fingerprint`` with the ``root`` of its group and the smallest ``first`` of its rows."""
    distinct = marked.groupBy("fingerprint").agg(F.min(first).alias("first"))
    members = connected_components(near_links(distinct, distance))
    return distinct.join(members, distinct.fingerprint == members.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The group of near-duplicates of every document: ``doc_id``, ``fingerprint``, ``component_id``.

    Documents belong together if a chain of fingerprints, each at most
    ``distance`` bits from the next, leads from one to the other;
    ``component_id`` is the smallest ``doc_id`` of the group and
    ``fingerprint`` has 16 hexadecimal digits.  Equal fingerprints are searched
    once, however many documents share them.

    Texts without words (null, empty, blank) have fingerprint zero and are one
    another's duplicates.  Texts of fewer words than a shingle are one shingle.
    Repeated rows each get their row; other columns are ignored.
    """
    marked = fingerprinted(docs, shingle)
    members = rooted(marked, F.col("doc_id"), distance)
    firsts = members.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = members.join(firsts, "root").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(groups, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return near_duplicates(table(spark, data_dir, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Documents without an id come last.  Texts that share an id, or have none,
    are told apart by a hash of the text, which also decides between them.
    """
    marked = fingerprinted(keyed(docs), 3, ("text_key",))
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    kept = (rooted(marked, first, 3).groupBy("root").agg(F.min("first").alias("first"))
            .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key")))
    return (docs.join(kept, docs.doc_id.eqNullSafe(kept.kept_id) & (text_key() == kept.kept_key), "left_semi")
            .dropDuplicates(["doc_id", "text"]))
