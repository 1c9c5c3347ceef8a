"""Alignment of two tokenizers: which tokens of one stand for which of the other, and how common each pair is."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelab.llm.components import stored
from sitelab.llm.pretokens import SPACE, Memo, Pretokens, character_classes, code_points, split_words, word_starts
from sitelab.llm.texts import keyed, map_batches, table, text_slices
from sitelab.llm.token_counts import PieceCounter
from sitelab.llm.token_files import LibraryEncoder

#: Pairs of ids in one table at most; more pairs make more tables, each with its own pass over the documents.
TABLE_PAIRS = 1 << 24
#: Pairs held at once while a task expands groups or merges its counts.
HELD_PAIRS = 1 << 21
#: Stretches of text whose ids a worker remembers, and those that it encodes as one text.
KNOWN, BLOCK = 1_000_000, 1000
#: Counts per row of a dense vector on its way to the sum.
CHUNK = 1 << 16
#: Vectors added by one task of the first level of the sum.
FAN_IN = 32
ONES = np.array([i.bit_count() for i in range(256)], np.uint8)


class PerfectTable:
    """A minimal perfect hash of distinct integers, with the integers in the order of their slots.

    Keys that meet no other key in a level's bits stay there, the others try
    the next level; a key's slot is the number of bits set before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []  # size, bits, slots before each byte
        order, rest, used = [keys[:0]], keys, 0
        while len(rest):
            size = 2 * len(rest) + 64
            places = self._places(rest, len(self.levels), size)
            alone = np.bincount(places, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little")
            before = used + np.cumsum(np.append(0, ONES[bits[:-1]]), dtype=np.int64)
            self.levels.append((size, bits, before))
            fits = alone[places]
            order.append(rest[fits][np.argsort(places[fits])])
            used += len(order[-1])
            rest = rest[~fits]
        self.keys = np.concatenate(order)

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for those that the table does not hold."""
        slots, rest = np.full(len(keys), -1), np.arange(len(keys))
        for level, (size, bits, before) in enumerate(self.levels):
            places = self._places(keys[rest], level, size)
            byte, bit = places >> 3, (places & 7).astype(np.uint8)
            here = (bits[byte] >> bit) & 1 == 1
            byte, bit = byte[here], bit[here]
            slots[rest[here]] = before[byte] + ONES[bits[byte] & ((1 << bit.astype(np.int64)) - 1)]
            rest = rest[~here]
        held = slots >= 0
        slots[held] = np.where(self.keys[slots[held]] == keys[held], slots[held], -1)
        return slots


class PieceEncoder(PieceCounter):
    """The ids of a SentencePiece model, found once per distinct stretch of text."""

    def __init__(self, model_file: str):
        super().__init__(model_file)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes_of = [bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode()
                         for i, n in enumerate(names)]
        self.blank = names.index("▁")

    def ids(self, stretches: list[bytes]) -> list[bytes | None]:
        """Ids as little-endian unsigned 32-bit integers; ``None`` where they don't stand for the stretch's bytes."""
        texts = [p.decode() for p in stretches]
        bare = [t[0] not in " ▁" for t in texts]  # see PieceCounter for the signs put before a pre-token
        found = self.model.encode(["\n" + t if b else t[1:] for t, b in zip(texts, bare)], num_threads=1)
        found = [ids[2:] if b else ids or [self.blank] for ids, b in zip(found, bare)]
        return [array("I", ids).tobytes() if b"".join(map(self.bytes_of.__getitem__, ids)) == p else None
                for ids, p in zip(found, stretches)]


class Groups:
    """Tokens of stretches of text, cut into groups that cover the same bytes: the group of each id of both tokenizers."""

    def __init__(self, first: list[bytes], second: list[bytes], sizes: tuple[np.ndarray, np.ndarray]):
        """``sizes``: the bytes that each id of either tokenizer stands for."""
        self.n_a, self.n_b = (np.array(list(map(len, side)), np.int64) // 4 for side in (first, second))
        self.a, self.b = (np.frombuffer(b"".join(side), "<u4").astype(np.int64) for side in (first, second))
        ends_a, ends_b = np.cumsum(sizes[0][self.a]), np.cumsum(sizes[1][self.b])
        ends = ends_a[np.isin(ends_a, ends_b, assume_unique=True, kind="sort")]
        self.group_a, self.group_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        last = np.cumsum(self.n_a)[self.n_a > 0] - 1  # the last token of every stretch that has any
        self.stretch = np.flatnonzero(self.n_a)[np.searchsorted(ends_a[last], ends)]
        self.links = np.bincount(self.group_a, minlength=len(ends)) * np.bincount(self.group_b, minlength=len(ends))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per stretch the sum of ``values``, given per group."""
        return np.bincount(self.stretch, values, len(self.n_a)).astype(np.int64)

    def pairs(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Stretch, pair of ids (``a * width + b``) and number of links; a pair may come again for another group."""
        key_a, times_a = np.unique(self.group_a << 20 | self.a, return_counts=True)
        key_b, times_b = np.unique(self.group_b << 20 | self.b, return_counts=True)
        group, mates = key_a >> 20, np.bincount(key_b >> 20, minlength=len(self.stretch))
        first_mate = np.cumsum(mates) - mates
        for start, stop in cuts(mates[group]):  # long groups of many ids have many pairs
            own = group[start:stop]
            row = np.repeat(np.arange(stop - start), mates[own])
            mate = first_mate[own][row] + np.arange(len(row)) - (np.cumsum(mates[own]) - mates[own])[row]
            ids = (key_a[start:stop][row] & 0xFFFFF) * width + (key_b[mate] & 0xFFFFF)
            yield self.stretch[own][row], ids, times_a[start:stop][row] * times_b[mate]

    def written(self, words: np.ndarray, count_a: int) -> list[bytes]:
        """Every stretch's groups as ``a1,a2|b1;a3|b2,b3;``, from the signs that stand for each id."""
        ends = [np.append(g[1:] != g[:-1], True)[:len(g)] for g in (self.group_a, self.group_b)]
        order = np.empty(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + np.searchsorted(self.group_b, self.group_a)] = 2 * self.a + ends[0]
        order[np.arange(len(self.b)) + np.searchsorted(self.group_a, self.group_b, "right")] = (
            2 * (count_a + self.b) + ends[1])
        signs = words[order].view(np.uint8).reshape(len(order), words.itemsize)
        used = signs != 0  # shorter words are filled up with zeros
        data = signs[used].tobytes()
        ends = np.cumsum(np.append(0, np.count_nonzero(used, axis=1)))
        bounds = ends[np.cumsum(np.append(0, self.n_a + self.n_b))].tolist()
        return [data[a:b] for a, b in zip(bounds, bounds[1:])]


class Aligner:
    """Two tokenizers, and the stretches of text that both encode by themselves.

    A stretch ends where both tokenizers start a new pre-token, mostly with a
    word, so each distinct stretch of a slice of texts is aligned only once.
    """

    def __init__(self, tokenizer_file: str, model_file: str):
        self.first, self.second = LibraryEncoder(tokenizer_file), PieceEncoder(model_file)
        library = self.first.library
        # A byte-level vocabulary writes one sign per byte.
        self.sizes = (np.array([len(library.id_to_token(i)) for i in range(library.get_vocab_size())]),
                      np.array([len(b) for b in self.second.bytes_of]))
        self.width = len(self.sizes[1])
        ends = ((b",", b"|"), (b",", b";"))  # within and at the end of a group's ids, of either tokenizer
        self.words = np.array([b"%d%s" % (i, end) for size, pair in zip(self.sizes, ends)
                               for i in range(len(size)) for end in pair])
        self.memo = Memo(self._encode, KNOWN)

    def _encode(self, stretches: list[bytes]) -> list[tuple[bytes, bytes] | None]:
        """The ids of both tokenizers; ``None`` for stretches that one of them changes."""
        texts = [s.decode() for s in stretches]
        parts = split_words(texts)
        first = parts.joined_ids(list(map(self.first.one, parts.distinct)))
        return [b if b is None else (a, b) for a, b in zip(first, self._pieces(stretches, texts))]

    def _pieces(self, stretches: list[bytes], texts: list[str]) -> list[bytes | None]:
        """The ids of the second tokenizer.

        It is many times faster on one text of many stretches, which line feeds
        keep apart unless U+2581 changes them.
        """
        found: list[bytes | None] = []
        for start in range(0, len(texts), BLOCK):
            own, line = stretches[start:start + BLOCK], "\n".join(texts[start:start + BLOCK])
            ids = self.second.model.encode("\n" + line, num_threads=1)[2:]
            if b"".join(map(self.second.bytes_of.__getitem__, ids)) != line.encode():
                found += self.second.ids(own)
                continue
            ids = np.array(ids, "<u4")
            stops = np.cumsum([len(s) + 1 for s in own]) - 1  # each but the last is followed by a line feed
            last = (np.searchsorted(np.cumsum(self.sizes[1][ids]), stops) + 1).tolist()
            data = ids.tobytes()
            found += [data[4 * a:4 * b] for a, b in zip([0, *(i + 1 for i in last)], last)]
        return found

    def align(self, texts: list[str]) -> tuple[Pretokens, np.ndarray, Groups]:
        """The stretches of every text, whether both tokenizers give it back byte by byte, and the stretches' groups."""
        texts = [" " + t if t else "" for t in texts]
        points, first = code_points(texts)
        starts = word_starts(points, first) & self.second.starts(points, first)
        # White space is split by what follows it, so a word stays with the white space before it.
        spaces = character_classes()[points] == SPACE
        starts[1:] &= ~spaces[:-1] | spaces[1:]
        starts[first[:-1][np.diff(first) > 0]] = True
        parts = Pretokens(texts, points, starts, first)
        found = self.memo.of(parts.distinct)
        whole = parts.totals(np.array([f is None for f in found], np.int64)) == 0
        return parts, whole, Groups(*([f[i] if f else b"" for f in found] for i in (0, 1)), self.sizes)


@cache
def aligner(tokenizer_file: str, model_file: str) -> Aligner:
    """The aligner of two tokenizer files, built once per worker."""
    return Aligner(tokenizer_file, model_file)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; sorting beats the hash table of ``np.unique`` on long arrays."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of the values of each."""
    distinct, place = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(distinct), np.int64)
    np.add.at(sums, place, values)
    return distinct, sums


def linked_pairs(docs: DataFrame, files: tuple[str, str]) -> DataFrame:
    """First pass: the pairs of ids that each task's documents link (``pair``), and in how many (``documents``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for part in text_slices(batches):
            own = aligner(*files)
            parts, whole, groups = own.align([t or "" for t in part.column("text").to_pylist()])
            text = np.repeat(np.arange(part.num_rows), np.diff(parts.bounds))
            # Which texts hold a stretch: runs of the different (stretch, text) in order.
            places = distinct((parts.codes.astype(np.int64) << 32 | text)[whole[text]])
            runs = np.searchsorted(places >> 32, np.arange(len(parts.distinct) + 1))
            found: list[np.ndarray] = []
            for stretch, pair, _ in groups.pairs(own.width):
                for a, b in cuts(np.diff(runs)[stretch]):
                    times = np.diff(runs)[stretch[a:b]]
                    row = np.repeat(np.arange(b - a), times)
                    place = runs[stretch[a:b]][row] + np.arange(len(row)) - (np.cumsum(times) - times)[row]
                    found.append(distinct((places[place] & 0xFFFFFFFF) << 40 | pair[a:b][row]))
            found = distinct(np.concatenate(found)) if len(found) > 1 else np.concatenate([*found, places[:0]])
            found &= (1 << 40) - 1
            held = summed(np.append(held[0], found), np.append(held[1], np.ones(len(found), np.int64)))
            if len(held[0]) > HELD_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(h) for h in held], ["pair", "documents"])
                held = (held[0][:0], held[1][:0])
        yield pa.RecordBatch.from_arrays([pa.array(h) for h in held], ["pair", "documents"])

    return map_batches(docs.select("text"), run, "pair long, documents long")


def cuts(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose ``sizes`` add up to about ``HELD_PAIRS``."""
    so_far, start = np.cumsum(sizes), 0
    while start < len(sizes):
        base = so_far[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(so_far, base + HELD_PAIRS, "right")))
        yield start, stop
        start = stop


def count_vector(counts: DataFrame, hashed: PerfectTable) -> np.ndarray:
    """The documents of every pair in ``hashed``, by slot: each task's dense vector, added up in a tree."""
    shared = counts.sparkSession.sparkContext.broadcast(hashed)
    size = len(hashed.keys)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(size, np.int64)
        for batch in batches:
            slots = shared.value.find(batch.column(0).to_numpy())
            np.add.at(vector, slots[slots >= 0], batch.column(1).to_numpy()[slots >= 0])
        yield from rows({i: vector[i * CHUNK:(i + 1) * CHUNK] for i in range(-(-size // CHUNK))})

    def rows(chunks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for i, values in chunks.items():
            if values.any():
                yield pa.RecordBatch.from_pydict({"chunk": pa.array([i], pa.int32()), "counts": [values.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[i] = sums.get(i, 0) + np.frombuffer(values, np.int64)
        yield from rows(sums)

    schema = "chunk int, counts binary"
    vectors = map_batches(counts, dense, schema).withColumn("branch", F.floor(F.spark_partition_id() / FAN_IN))
    branches = map_batches(vectors.repartition("chunk", "branch").select("chunk", "counts"), add, schema)
    total = np.zeros(size, np.int64)
    for row in map_batches(branches.repartition("chunk"), add, schema).toLocalIterator():
        start = row["chunk"] * CHUNK
        total[start:start + CHUNK] = np.frombuffer(row["counts"], np.int64)
    shared.unpersist()
    return total


def align_tokenizers(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Align the tokens of a byte-level BPE tokenizer (A) and a SentencePiece model (B) in every whole text.

    Tokens are cut into groups where both have a token end, and every A token
    of a group is linked to every B token of it.  A first pass finds the pairs
    of ids that the corpus links and in how many documents each; a minimal
    perfect hash gives every pair its place in the vectors of counts.  A second
    pass aligns the documents again and looks their links up.

    Returns ``doc_id``, the numbers of tokens, groups and links (``n_a``,
    ``n_b``, ``n_groups``, ``n_links``), of links whose pair is the most common
    one of its A id (``n_best``, ties included), the counts summed over all
    links (``count_sum``), and ``groups_sha256``, a digest of the groups.

    Both tokenizers see a blank before the text, and no special tokens.  Null
    and empty texts, and those that a tokenizer does not give back byte by byte
    (B reads U+2581 as a blank), have no tokens: zeros and an empty digest.
    Repeated rows each count as a document; an empty table gives an empty
    result; other columns are ignored.  A task needs memory for the longest
    text and for one table of pairs.
    """
    context, files = docs.sparkSession.sparkContext, (tokenizer_file, model_file)
    counts = stored(linked_pairs(docs, files), "linked_pairs")
    pairs = stored(counts.select("pair").distinct(), "distinct_pairs")
    tables = max(1, -(-pairs.count() // TABLE_PAIRS))
    width = PieceEncoder(model_file).model.get_piece_size()
    best = np.zeros(1 << 20, np.int64)  # the highest count of each A id
    counted = []
    for number in range(tables):
        own = F.pmod(F.xxhash64("pair"), F.lit(tables)) == number
        keys = pairs.where(own).toArrow().column(0).to_numpy()  # about TABLE_PAIRS at most
        hashed = PerfectTable(np.sort(keys))
        vector = count_vector(counts.where(own), hashed)
        np.maximum.at(best, hashed.keys // width, vector)
        counted.append(context.broadcast((hashed, vector)))
    shared_best = context.broadcast(best)

    def look_up(number: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashed, vector = counted[number].value
            for part in text_slices(batches):
                own = aligner(*files)
                parts, whole, groups = own.align([t or "" for t in part.column("text").to_pylist()])
                leads, total = np.zeros(len(parts.distinct), np.int64), np.zeros(len(parts.distinct), np.int64)
                for stretch, pair, links in groups.pairs(own.width):
                    slots = hashed.find(pair)
                    held = slots >= 0
                    stretch, links, count = stretch[held], links[held], vector[slots[held]]
                    np.add.at(total, stretch, links * count)
                    np.add.at(leads, stretch, links * (count == shared_best.value[pair[held] // width]))
                columns = {"n_a": groups.n_a, "n_b": groups.n_b, "n_groups": groups.sums(np.ones_like(groups.links)),
                           "n_links": groups.sums(groups.links), "n_best": leads, "count_sum": total}
                written = parts.joined(groups.written(own.words, len(own.sizes[0]))) if number == 0 else repeat(b"")
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "text_key": part.column("text_key"),
                    **{name: parts.totals(values) * whole for name, values in columns.items()},
                    "groups_sha256": [sha256(w[:-1]).hexdigest() if w and ok else "" for w, ok in zip(written, whole)]})

        numbers = ", ".join(f"{n} long" for n in ("text_key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"))
        return map_batches(keyed(docs), run, f"doc_id {dict(docs.dtypes)['doc_id']}, {numbers}, groups_sha256 string")

    rows = look_up(0)
    for number in range(1, tables):
        # Equal documents have equal rows, so one of each is enough to add to all of them.
        more = look_up(number).groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
            F.max("n_best").alias("more_best"), F.max("count_sum").alias("more_sum"))
        same = F.col("doc_id").eqNullSafe(F.col("id")) & F.col("text_key").eqNullSafe(F.col("key"))
        rows = (rows.join(more, same).withColumn("n_best", F.col("n_best") + F.col("more_best"))
                .withColumn("count_sum", F.col("count_sum") + F.col("more_sum")).drop("id", "key", "more_best", "more_sum"))
    return rows.drop("text_key")


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None,
                       model_file: str | None = None) -> DataFrame:
    """How the tokens of an English byte vocabulary and of a SentencePiece model align in every document."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    return align_tokenizers(table(spark, data_dir, "documents"),
                            tokenizer_file or os.path.join(folder, "byte_bpe_50k.json"),
                            model_file or os.path.join(folder, "piece_bpe_32k.model"))
