"""The operators of this package applied to the text tables of a data folder.

Each function takes a session and the folder of ``<table>.parquet`` inputs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, mixing, quality, search, secret_scan, sharding, simhash, toxicity, url_filter, vectors, warc, whitening
from strata.llm.frames import word_count
from strata.session import checkpoint_dir, stable
from strata.sources.tables import read_source

RANKS = "byte_bpe_multi_50k.tiktoken"


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    docs = read_source(spark, data_dir, "documents")
    sized = stable(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("content")))
    return mixing.mix(sized, "size", ["doc_id", "content", "size"]).select(
        "doc_id", "size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("size")).alias("taken"), "source", "mix.copies"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives into the shared folder and list the records read back."""
    folder = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_archives(read_source(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of each document: counts by known form, a digest of their places, and all spans."""
    found = secret_scan.find_secrets(read_source(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
        F.sha2(secret_scan.told(base), 256).alias("base_sha256"), secret_scan.told(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a classifier that learnt from four fifths of the labels."""
    docs = read_source(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_source(spark, data_dir, "labels").where(~held_out)
    model = toxicity.fit_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 16 shards of equal row counts that each match the mix of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = read_source(spark, data_dir, "documents").select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.interleave(docs, 16, ["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("placed.shard").cast("int").alias("shard"),
        F.col("placed.slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings of equal label whose cosine is 0.93 or more."""
    return vectors.near_vectors(read_source(spark, data_dir, "embeddings"), 0.93)


def near_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over 3-word shingles differ in 3 bits or fewer."""
    groups = simhash.near_duplicates(read_source(spark, data_dir, "documents"), shingle=3, budget=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it reads like its language."""
    return quality.judge(read_source(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    The vocabulary lies in ``tokenizer_dir``, by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    return bpe.encode_texts(read_source(spark, data_dir, "documents"), load_ranks(tokenizer_dir), with_ids=False)


def load_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The content of the rank file in a tokenizer folder."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def whitened_vectors(spark: SparkSession, data_dir: str, components: int = 32) -> DataFrame:
    """Whitened coordinates of every embedding, one row for each, on a grid of 64 steps a unit.

    Embeddings that are null or hold null or non-finite entries are left out.
    """
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # NaN exceeds infinity
    on_grid = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    rows = read_source(spark, data_dir, "embeddings").where(usable).select("vec_id", on_grid.alias("x"))
    model = whitening.fit_whitening(rows, "x", components)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    placed = rows.select("vec_id", model.apply(F.col("x")).alias("at"))
    explained = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    return placed.select("vec_id", "at.deviation", F.posexplode("at.whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return search.search(read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "benchmark"))


# Hosts and paths whose verdict is settled; the longest rule that fits a URL decides.
URL_RULES = [
    url_filter.parse_rule(url_filter.BLOCK, "net/"),
    url_filter.parse_rule(url_filter.ALLOW, "example.net/en/"),
    url_filter.parse_rule(url_filter.BLOCK, "example.com/de/"),
    url_filter.parse_rule(url_filter.ALLOW, "org/fr/"),
]


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked: by rule, or by the words of its host and path."""
    pages = read_source(spark, data_dir, "pages")
    words = url_filter.word_frequencies(F.regexp_replace("html", "<[^>]*>", " "), pages)
    judged = url_filter.judge_urls(pages.select("page_id", "url"), URL_RULES, stable(words))
    return judged.select("page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict", "judged.score")
