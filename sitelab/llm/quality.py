"""A quality classifier that compares how well good and bad examples help to compress a text."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelab.llm.components import stored
from sitelab.llm.language import fold
from sitelab.llm.texts import map_texts, table

#: Bytes compressed at a time: a dictionary helps at the start of a stream only.
PIECE_BYTES = 2048


@dataclass
class CompressionClassifier:
    """Two dictionaries and the calibration of compressed sizes to a probability."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = (1.0, 0.0, 0.0)
    level: int = 6

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for data in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=self.level)
            out.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))
        return out

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    def sizes(self, texts: list[str]) -> np.ndarray:
        """Per text: the share by which the good dictionary beats the bad one, the log of what is left, and 1.

        The second number tells texts that shrink to nothing under either
        dictionary, such as one word over and over, from ordinary prose.
        """
        good, bad = (c.compress for c in self.compressors)
        out = np.ones((len(texts), 3))
        for row, text in enumerate(texts):
            data = text.encode()
            pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
            a, b = sum([len(good(p)) for p in pieces]), sum([len(bad(p)) for p in pieces])
            out[row, :2] = (2 * (b - a) / (a + b), np.log((a + b) / 2 / len(data))) if pieces else 0
        return out

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is good."""
        return 1 / (1 + np.exp(-np.clip(self.sizes(texts) @ np.array(self.weights), -30, 30)))


def calibrate(sizes: np.ndarray, good: np.ndarray, rounds: int = 30) -> tuple[float, ...]:
    """Fit a logistic curve from compressed sizes to labels by Newton's method, lightly regularised."""
    w, ridge = np.zeros(sizes.shape[1]), 0.01 * np.eye(sizes.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(sizes @ w, -30, 30)))
        w += np.linalg.solve((sizes.T * (p * (1 - p))) @ sizes + ridge, sizes.T @ (good - p) - ridge @ w)
    return tuple(w.tolist())


def train_quality_classifier(docs: DataFrame, labels: DataFrame, per_label: int = 2000,
                             dictionary_bytes: int = 110_000) -> CompressionClassifier:
    """Learn from a bounded sample of the texts in ``docs`` that ``labels`` (``doc_id``, ``quality`` 1 or 0) cover.

    At most ``per_label`` different texts of each label are used, chosen by a
    hash so that every run takes the same ones.  Every other one gives a piece
    to its label's dictionary (``dictionary_bytes`` in all); the rest, as
    whole texts, calibrate the score.  Without examples every score is one
    half.

    Only ids and hashes are dealt to meet the labels.  The texts of the sample
    are then read through a broadcast of its ids, and only their pieces and
    compressed sizes reach the driver.
    """
    hashes = docs.where("length(text) > 0").select("doc_id", F.xxhash64("text").alias("rank"))
    known = hashes.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    known = stored(known.groupBy("quality", "rank").agg(F.min("doc_id").alias("doc_id")), "labelled_hashes")
    own = Window.partitionBy("quality")
    chosen = [known.where(F.col("quality") == label).orderBy("rank").limit(per_label) for label in (0, 1)]
    chosen = chosen[0].union(chosen[1])  # 2 * per_label rows at most
    chosen = chosen.withColumn("nth", F.row_number().over(own.orderBy("rank"))).withColumn("of", F.count("*").over(own))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("rank")).join(F.broadcast(chosen), ["doc_id", "rank"])
    texts = stored(texts.dropDuplicates(["quality", "rank"]), "labelled_texts")

    def dictionary(label: int) -> bytes:
        own = texts.where((F.col("quality") == label) & (F.col("nth") % 2 == 1))
        share = max(1, dictionary_bytes // max(1, own.count()) - 1)
        data = F.col("text").cast("binary")
        start = F.pmod("rank", F.greatest(F.octet_length("text") - share, F.lit(1))).cast("int")  # from all parts of texts
        pieces = own.select("rank", F.substring(data, start + 1, F.lit(share)).alias("piece")).collect()
        return b"\n".join(bytes(r.piece) for r in sorted(pieces, key=lambda r: r["rank"])) or b"\0" * 8

    model = CompressionClassifier(dictionary(1), dictionary(0))
    held = texts.where("nth % 2 = 0 or of = 1")
    sizes = map_texts(held, lambda part, _: {"sizes": pa.array(model.sizes(part).tolist(), pa.list_(pa.float64()))},
                      "sizes array<double>", ("quality", "rank")).collect()
    sizes.sort(key=lambda r: (r["quality"], r["rank"]))
    if sizes:
        model.weights = calibrate(np.array([r.sizes for r in sizes]), np.array([r.quality for r in sizes], float))
    return model


def score_quality(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """The quality of every whole text from 0 to 1: ``doc_id``, ``score``.

    Null and empty texts compress alike under both dictionaries and get the
    score of that; repeated rows each get their row; other columns are ignored.
    """
    return map_texts(docs, lambda texts, _: {"score": pa.array(model.scores(texts), pa.float64())}, "score double")


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """The quality of every document; one fold in four of the labels is held out of training."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    known = labels.where(fold("doc_id", 4) != 2).select("doc_id", "quality")
    model = train_quality_classifier(docs, known)
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    return (score_quality(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
