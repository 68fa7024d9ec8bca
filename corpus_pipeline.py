"""Prepare a training corpus from raw documents, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, passages that repeat across documents are
cut out, sources are mixed to target shares, and the texts are packed into training sequences. Each stage takes
all that the stage before it kept. Stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import mixing, packing, repeats, simhash, toxicity
from tidewater.llm.shared import BATCH_ROWS, batches_of_long_texts, stored
from tidewater.llm.tokens import default_tokenizer
from tidewater.sources.tables import read_table

# Words of the shortest repeated passage that is cut out.
PASSAGE_WORDS = 51

# At most so many documents share a sequence, each with its own part of the attention mask.
SEQUENCE = packing.Capacity(tokens=4096, documents=32)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labels table finds toxic."""
    batches_of_long_texts(spark)
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in at most four bits."""
    batches_of_long_texts(spark)
    return simhash.keep_one(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words out of texts that also occur elsewhere."""
    batches_of_long_texts(spark)
    return repeats.without_passages(docs, PASSAGE_WORDS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents by domain, language and source; a document chosen for two epochs comes twice."""
    batches_of_long_texts(spark)
    chosen = mixing.mix(docs, mixing.corpus_tree())
    return chosen.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts' tokens into sequences."""
    batches_of_long_texts(spark)
    return packing.pack(docs, default_tokenizer(), capacity=SEQUENCE, known_words=100_000)  # workers also serve the other stages


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash near-duplicates", remove_near_duplicates),
    ("suffix-array repeats", remove_repeated_passages),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table; each stage's result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    rows = spark.conf.get(BATCH_ROWS)
    try:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    finally:
        spark.conf.set(BATCH_ROWS, rows)  # the stages lower it for their long texts
    return docs
