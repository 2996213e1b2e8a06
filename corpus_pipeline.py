"""The corpus pipeline: from raw documents to token ids.

Toxic documents leave, one document of each group of near duplicates stays, documents that
leak benchmark items leave, credentials are cut out of the texts, and the rest is encoded.
Each stage is written as Parquet and reread, so a stopped run can go on from the last stage
written and no stage depends on executors keeping earlier results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlink.llm import byte_pairs, decontamination, near_duplicates, secrets, toxicity
from stormlink.tables import kept_table, read_table


def harmless(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the folder's labels, scores below 0.5."""
    model = toxicity.fit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return toxicity.with_toxicity(docs, model, score_col="__toxicity").where("__toxicity < 0.5").drop("__toxicity")


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.without_leaks(docs, read_table(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their credentials replaced by a mark and ``n_chars`` counted again."""
    clean = secrets.without_secrets(docs, secrets.fit(secrets.example_findings(spark)))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids (packed 32-bit numbers) and their count."""
    encoded = byte_pairs.with_token_ids(docs.select("doc_id", "lang", "source", "text"), byte_pairs.default_ranks())
    return encoded.select("doc_id", "lang", "source", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", harmless),
    ("near duplicates", distinct_texts),
    ("decontamination", unleaked),
    ("secrets", without_secrets),
    ("encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the encoded corpus."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept_table(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
