"""Token counts of whole texts without producing token ids."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelab.llm.pretokens import Memo, Pretokens, code_points
from sitelab.llm.texts import map_texts, table

BLANKS = (0x20, 0x2581)


class PieceCounter:
    """Counts a SentencePiece BPE model's pieces once per distinct pre-token.

    A merge can only join two characters that stand side by side in some piece
    of the vocabulary, so cutting a text wherever they do not leaves the
    library's result unchanged.  Needs a model that keeps white space as it is
    and puts one blank before the text.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        probe = self.model.encode("a  b\nc ", out_type=str)
        if "".join(probe) != "▁a▁▁b<0x0A>c▁":
            raise ValueError(f"{model_file}: the model rewrites white space or has no byte pieces")
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        pieces = [p for p in pieces if len(p) > 1 and not (p[0] == "<" and p[-1] == ">")]
        if any(b == "▁" != a for p in pieces for a, b in zip(p, p[1:])):
            raise ValueError(f"{model_file}: a piece spans two words")
        self.inside = np.zeros(0x110000, bool)  # characters of pieces that merges can make
        self.inside[[ord(c) for p in pieces for c in p]] = True
        self.pairs = np.ones((129, 129), bool)  # neighbours in some piece; 128: any sign beyond ASCII
        self.pairs[:128, :128] = False
        for piece in pieces:
            for a, b in zip(map(ord, piece), map(ord, piece[1:])):
                self.pairs[min(a, 128), min(b, 128)] = True
        self.memo = Memo(self._count)

    def _count(self, pretokens: list[bytes]) -> list[int]:
        # The library puts a blank before each text: it stands for a pre-token's own first blank;
        # a pre-token without one is counted behind a line feed, which joins nothing.
        texts = [p.decode() for p in pretokens]
        bare = [t[0] not in " ▁" for t in texts]
        ids = self.model.encode(["\n" + t if b else t[1:] for t, b in zip(texts, bare)], num_threads=1)
        return [len(i) - 2 * b if b or len(t) > 1 else 1 for i, b, t in zip(ids, bare, texts)]

    def split(self, texts: list[str]) -> Pretokens:
        points, first = code_points(texts)
        return Pretokens(texts, points, self.starts(points, first), first)

    def starts(self, points: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Whether a pre-token starts at each code point; ``first`` is where the texts start."""
        starts = np.zeros(len(points) + 1, bool)
        starts[first] = True
        starts = starts[:-1]
        blank = (points == BLANKS[0]) | (points == BLANKS[1])
        plain = np.minimum(np.where(blank, 128, points), 128)
        inside = self.inside[points] | blank
        starts[1:] |= (blank[1:] & ~blank[:-1]) | ~(inside[1:] & inside[:-1]) | ~self.pairs[plain[:-1], plain[1:]]
        return starts

    def counts(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        parts = self.split([" " + t if t else t for t in texts])
        return parts.totals(np.array(self.memo.of(parts.distinct), np.int64))


@cache
def piece_counter(model_file: str) -> PieceCounter:
    """The counter of a model, built once per worker."""
    return PieceCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Bytes and tokens of every text: ``doc_id``, ``n_bytes``, ``n_tokens``.

    Each task finds the distinct pre-tokens of its texts, counts the pieces of
    each once with the SentencePiece library, joins the counts to the texts'
    pre-tokens and sums them; no ids are kept and nothing is shuffled.  Counts
    equal those of encoding the whole text, without begin or end tokens.

    A null text counts as empty (0 bytes, 0 tokens).  Repeated rows each get
    their row, an empty table gives an empty result, other columns are ignored.
    """
    def work(texts: list[str], part: pa.RecordBatch) -> dict:
        return {"n_bytes": pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64()),
                "n_tokens": pa.array(piece_counter(model_file).counts(texts), pa.int64())}

    return map_texts(docs, work, "n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Tokens of every document and whether they exceed a context of ``limit`` tokens."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(table(spark, data_dir, "documents"), model_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
