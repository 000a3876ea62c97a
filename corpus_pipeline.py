"""From raw documents to training tokens, in five stages.

``run`` applies the stages in turn to the documents of a data folder. Every stage takes and
returns rows with the columns of documents, except the last, which returns tokens. Results are
written as Parquet between stages, so a lost executor costs at most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.mixing import Mix, cycling_weights
from spendscope.llm.passages import drop_passages, repeated_passages
from spendscope.llm.pieces import default_model, encode_texts
from spendscope.llm.quality import score_quality, train_quality
from spendscope.llm.simhash import near_groups
from spendscope.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if model is None:
        return docs
    scores = score_quality(docs, model).filter("quality_score < 0.5").select("doc_id")
    return docs.join(materialize(scores, "rejected"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    spare = near_groups(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(materialize(spare, "near-copies"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and state the new lengths."""
    shorter = drop_passages(docs, materialize(repeated_passages(docs), "passages"))
    return shorter.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their target weights."""
    return Mix(docs, cycling_weights()).repeat(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_texts(docs, default_model()).withColumn("n_pieces", F.size("piece_ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
