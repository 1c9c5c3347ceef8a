"""The corpus pipeline as a whole, on odd rows with columns named like the stages' own."""

from __future__ import annotations

import random

import pytest
import tiktoken

import corpus_pipeline
from sitelab.llm.byte_bpe import ByteBPE

CLASHING = ("score", "lang_pred", "mixture", "lettered", "kept", "text_key", "n_bytes", "packed", "spans", "n_removed",
            "fingerprint", "root", "first", "kept_id", "bad_id", "n_hit", "others", "c0", "two words")


@pytest.fixture
def made_up(spark, tmp_path):
    """Texts made up for the test: clean ones, copies, near copies, a shared passage, a benchmark item, odd rows."""
    pick = random.Random(11)
    words = ["".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 9))) for _ in range(3000)]

    def prose(n):
        return " ".join(pick.choices(words, k=n))

    passage, item = prose(80), prose(30)
    clean = [prose(120) for _ in range(20)]
    near = prose(2000)
    texts = {i: t for i, t in enumerate(clean)}
    texts |= {30: clean[3], 31: near, 32: near + " end", 40: f"{prose(60)} {passage} {prose(60)}", 41: f"{prose(60)} {passage}",
              42: passage, 50: f"{prose(40)} {item} {prose(20)}", 60: None, 61: "", 62: "12 !?", 63: "\n"}
    rows = [(i, t, "xx" if i % 2 else None, "web", None if t is None else len(t), *("clash",) * len(CLASHING))
            for i, t in texts.items()]
    extra = "".join(f", `{c}` string" for c in CLASHING)
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long{extra}")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), texts, passage


def test_stages_keep_clean_texts_and_columns(spark, made_up, tokenizer):
    folder, texts, passage = made_up
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, folder)
        assert rows.columns == docs.columns and dict(rows.dtypes) == dict(docs.dtypes)
        path = f"{folder}/{name}"
        rows.write.parquet(path)
        docs = spark.read.parquet(path)
        found = docs.collect()
        kept[name] = {r.doc_id for r in found}
        assert all(r[c] == "clash" for r in found for c in CLASHING) and all(r.lang == "xx" for r in found)
    assert set(texts) - kept["language"] == {60, 61, 62, 63}
    assert kept["language"] - kept["near_duplicates"] == {30, 32}
    assert kept["near_duplicates"] - kept["repeats"] == {42}
    assert kept["repeats"] - kept["decontamination"] == {50}
    left = {r.doc_id: r for r in docs.collect()}
    assert all(left[i].text == texts[i] for i in range(20))
    assert passage not in left[40].text and left[40].n_chars == len(left[40].text)

    final = {r.doc_id: r.token_ids for r in corpus_pipeline.run(spark, folder).collect()}
    ranks = ByteBPE.from_file(tokenizer("byte_bpe_multi_50k.tiktoken")).ranks
    library = tiktoken.Encoding("own", pat_str=r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""",
                                mergeable_ranks=ranks, special_tokens={})
    assert final == {i: library.encode_ordinary(r.text) for i, r in left.items()}
