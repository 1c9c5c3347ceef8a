"""Language identification for texts that may mix languages."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelab.llm.texts import as_before, map_batches, map_texts, table, text_slices, with_others

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
#: Texts whose n-gram counts are held as one matrix.
ROWS = 128


def _folding() -> np.ndarray:
    """Per byte: letters of ASCII in lower case, other ASCII signs as a blank, bytes of other scripts as they are."""
    return np.array([b if b > 127 or chr(b).islower() else ord(chr(b).lower()) if chr(b).isalpha() else 32
                     for b in range(256)], np.uint32)


FOLDED = _folding()


def gram_counts(texts: list[str], size: int) -> np.ndarray:
    """Counts of each text's byte trigrams, hashed to ``size`` features, one row per text.

    Signs between words count as one blank; trigrams of blanks around nothing are left out.
    """
    counts = np.zeros((len(texts), size), np.float32)
    for row, text in enumerate(texts):
        signs = FOLDED[np.frombuffer(f" {text} ".encode(), np.uint8)]
        signs = signs[np.append(True, (signs[1:] != 32) | (signs[:-1] != 32))]
        grams = (signs[:-2] << 16 | signs[1:-1] << 8 | signs[2:])[signs[1:-1] != 32]
        counts[row] = np.bincount((grams * np.uint32(2654435761)) >> np.uint32(16) & np.uint32(size - 1),
                                  minlength=size)
    return counts


@dataclass
class LanguageModel:
    """N-gram probabilities per language, and the mixture that explains a text best."""

    languages: list[str]
    probabilities: np.ndarray  # language x n-gram
    penalty: float = 8.0
    rounds: int = 12

    def mixtures(self, texts: list[str]) -> np.ndarray:
        """Each text's language proportions, one row per text.

        Starts from the language of the highest likelihood and adds the one
        that raises the likelihood most, proportions refitted by
        expectation-maximisation, as long as the gain exceeds ``penalty``
        times the logarithm of the text's length.
        """
        counts = gram_counts(texts, self.probabilities.shape[1])
        total = np.maximum(counts.sum(1), 1)
        best = counts @ np.log(self.probabilities).T
        likelihood = best.max(1)
        shares = np.eye(len(self.languages), dtype=np.float32)[best.argmax(1)]
        open_rows = np.arange(len(texts))
        for _ in range(len(self.languages) - 1):
            # The language whose n-grams the present mixture explains worst joins next.
            own = counts[open_rows]
            surprise = (own / (shares[open_rows] @ self.probabilities)) @ self.probabilities.T
            surprise[shares[open_rows] > 0] = -1
            trial = shares[open_rows] * 0.9
            trial[np.arange(len(open_rows)), surprise.argmax(1)] = 0.1
            for _ in range(self.rounds):
                trial *= (own / (trial @ self.probabilities)) @ self.probabilities.T / total[open_rows, None]
            reached = (own * np.log(np.maximum(trial @ self.probabilities, 1e-30))).sum(1)
            better = reached - likelihood[open_rows] > self.penalty * np.log(total[open_rows] + 1)
            open_rows = open_rows[better]
            if not len(open_rows):
                break
            shares[open_rows], likelihood[open_rows] = trial[better], reached[better]
        return shares / shares.sum(1, keepdims=True)


def train_language_model(examples: DataFrame, features: int = 4096) -> LanguageModel:
    """Learn n-gram probabilities from every row of ``examples`` (``text``, ``lang``).

    ``features`` is a power of two.  Tasks sum the n-gram counts of their rows
    per language; only these sums (languages x ``features`` numbers) reach
    Spark's driver.  Rows without text or language are left out.
    """
    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for part in text_slices(batches):
            texts, languages = part.column("text").to_pylist(), np.array(part.column("lang").to_pylist())
            for at in range(0, len(texts), ROWS):
                counts = gram_counts(texts[at:at + ROWS], features)
                for language in np.unique(languages[at:at + ROWS]):
                    sums[str(language)] = (sums.get(str(language), 0)
                                           + counts[languages[at:at + ROWS] == language].sum(0, dtype=np.float64))
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array(list(sums), pa.string()),
            "counts": pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))})

    known = examples.select("text", "lang").where("text is not null and lang is not null")
    rows = (map_batches(known, count, "lang string, counts array<double>")
            .select("lang", F.posexplode("counts").alias("feature", "n"))
            .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(rows.column("lang").to_pylist()))
    sums = np.full((len(languages), features), 0.5)
    where = [languages.index(x) for x in rows.column("lang").to_pylist()]
    sums[where, rows.column("feature").to_numpy()] += rows.column("n").to_numpy()
    return LanguageModel(languages, (sums / sums.sum(1, keepdims=True)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """The main language of every text: ``doc_id``, the columns of ``keep``, ``lang_pred``, ``score``, ``mixture``.

    ``score`` is the share of the text's n-grams that the language explains and
    ``mixture`` maps every language found to its share.  A null text or one
    without letters is ``und`` with score 0 and an empty mixture, and so is
    every text when the model has learnt no language.  Equal shares go to the
    language first in order.  Repeated rows each get their row.
    """
    def work(texts: list[str], _: pa.RecordBatch) -> dict:
        found: list[tuple[str, float, dict]] = [(UNDETERMINED, 0.0, {})] * len(texts)
        lettered = [i for i, t in enumerate(texts) if model.languages and LETTER.search(t)]
        for at in range(0, len(lettered), ROWS):
            rows = lettered[at:at + ROWS]
            for i, shares in zip(rows, model.mixtures([texts[i] for i in rows]).tolist()):
                top = max(shares)
                found[i] = (model.languages[shares.index(top)], min(1.0, top),
                            {x: s for x, s in zip(model.languages, shares) if s > 0})
        names, scores, mixtures = zip(*found) if found else ((), (), ())
        return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64()),
                "mixture": pa.array([list(m.items()) for m in mixtures], pa.map_(pa.string(), pa.float64()))}

    return map_texts(docs, work, "lang_pred string, score double, mixture map<string,double>", keep)


def fold(column: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of an id's text modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; one fold in three is held out of training."""
    docs = table(spark, data_dir, "documents")
    model = train_language_model(docs.where(fold("doc_id", 3) != 1))
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    return (identify_languages(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture"))


def _lettered(texts: list[str], _: pa.RecordBatch) -> dict:
    """Whether each text has letters."""
    return {"lettered": pa.array([LETTER.search(t) is not None for t in texts], pa.bool_())}


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose language can be told; texts without any words of a language go.

    A null ``lang`` is filled with the language identified; given ones stay.
    Without any label there is no language to learn: every text with letters
    stays and ``lang`` remains null.
    """
    model, rows = train_language_model(docs), with_others(docs)
    if not model.languages:
        return as_before(map_texts(rows, _lettered, "lettered boolean", ("text", "others")).where("lettered"), docs.columns)
    found = identify_languages(rows, model, keep=("text", "others")).where(F.col("lang_pred") != UNDETERMINED)
    place = [c for c in docs.columns if c not in ("doc_id", "text")].index("lang")
    return as_before(found, docs.columns, lang=f"coalesce(others.c{place}, lang_pred)")
