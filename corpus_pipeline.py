"""Turns a table of documents into packed training sequences.

Each stage takes all documents that the one before it kept, and its result is written
and read again, so a stage that fails is repeated alone. All stages but the last
return the columns of the documents they get.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm import jaccard, lines, mixture, packing, toxicity
from isobar.llm.tables import column
from isobar.session import save


def _carried(docs: DataFrame) -> DataFrame:
    """The columns that operators read, and all but the text once more as ``document``.

    Columns of the documents can't clash with the operators' own in this form.
    """
    own = [column(docs, "doc_id", "long"), column(docs, "text", "string"), column(docs, "source", "string")]
    return docs.select(*own, F.struct(F.lit(0), *[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"))


def _restored(carried: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The documents' own columns again, some of them with changed values."""
    values = {"text": F.col("text")} | changed
    return carried.select(*[values.get(c, F.col(f"document.`{c}`")).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labels finds toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = toxicity.score(_carried(docs), model, ["text", "document"])
    return _restored(scored.where(F.col("score") < toxicity.REJECTED_SCORE), docs.columns)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop boilerplate lines from all documents but the first that has them, and documents that this leaves without words."""
    cleaned = lines.drop_recurring(_carried(docs)).where((F.col("dropped_lines") == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    if "n_chars" not in docs.columns:
        return _restored(cleaned, docs.columns)
    n_chars = F.when(F.col("dropped_lines") > 0, F.length("text").cast("long")).otherwise(F.col("document.n_chars"))
    return _restored(cleaned, docs.columns, n_chars=n_chars)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of similar ones; rows that share an id go together."""
    found = jaccard.similar_documents(docs)
    dropped = found.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return _restored(mixture.mix(_carried(docs)), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of tokens."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_recurring_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), "pipeline")
    return docs
