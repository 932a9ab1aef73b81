"""The corpus pipeline: from raw documents to token digests of a mixed training corpus.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` is all that the stage
before it kept, and returns documents with the same columns; the last one returns
a row of token counts and digests per document. ``run`` writes each stage's
result to the shared folder and reads it again, so a lost executor costs at most
the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, mixing, secret_scan, simhash, toxicity
from strata.llm.frames import free_name, word_count
from strata.llm.queries import load_ranks
from strata.session import checkpoint_dir
from strata.sources.tables import read_source


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the classifier, fitted on all labels, calls toxic."""
    model = toxicity.fit_toxicity(read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "labels"))
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints link at 3 bits or fewer."""
    return simhash.drop_near_duplicates(docs, shingle=3, budget=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a placeholder; documents without any stay as they are."""
    at = free_name(docs, "secrets")
    found = secret_scan.find_secrets(docs)
    text = secret_scan.redact(F.col("text"), F.col(at))
    n_chars = F.when(F.size(at) > 0, F.length(text).cast("long")).otherwise(F.col("n_chars"))
    return found.withColumns({"text": text, "n_chars": n_chars}).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for: not at all, or up to 3 times."""
    size, content = free_name(docs, "size"), free_name(docs, "content")
    sized = docs.withColumns({size: word_count(F.col("text")), content: F.xxhash64("text")})
    at = free_name(sized, "mix")
    mixed = mixing.mix(sized, size, ["doc_id", content, size])
    repeated = mixed.where(F.col(f"{at}.copies") > 0).withColumn(size, F.explode(F.sequence(F.lit(1), F.col(f"{at}.copies"))))
    return repeated.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents with the byte-level vocabulary and decode them again."""
    return bpe.encode_texts(docs, load_ranks(), with_ids=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_source(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
