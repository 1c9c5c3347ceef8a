"""From raw documents to token ids: the stages that prepare a training corpus, each on all that the last one kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelab.llm.byte_bpe import encode_corpus
from sitelab.llm.decontamination import keep_uncontaminated
from sitelab.llm.language import keep_identified
from sitelab.llm.repeats import cut_repeats
from sitelab.llm.simhash import keep_one_of_each
from sitelab.llm.texts import table
from sitelab.session import fresh_path, output_root

STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("repeats", cut_repeats),
    ("decontamination", keep_uncontaminated),
    ("encoding", encode_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each written as Parquet and read by the next."""
    root = fresh_path(output_root(spark), "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
