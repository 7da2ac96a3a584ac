"""Corpus jobs over a data folder: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslake.llm.exact_dedup import text_groups
from accesslake.llm.filter_audit import audit_filters
from accesslake.llm.infilling import fill_in_middle, restored
from accesslake.llm.language import identify, train
from accesslake.llm.mixing import mix_sources
from accesslake.llm.near_dedup import near_duplicates
from accesslake.llm.neighbours import nearest
from accesslake.llm.packing import pack_documents
from accesslake.llm.quality import judge, train_quality
from accesslake.llm.set_join import similar_groups
from accesslake.llm.sharding import assign_shards
from accesslake.llm.substring_dedup import remove_repeats
from accesslake.llm.tables import utf8_size
from accesslake.llm.token_files import read_tokens, token_digests, write_tokens
from accesslake.llm.tokens import tokenizer_file
from accesslake.session import new_work_dir
from accesslake.sources.tables import read_table


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and reads back where each lies, its length and checksum."""
    path = new_work_dir(spark, "token-files")
    write_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_digests(read_tokens(spark, path))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row for each piece."""
    return pack_documents(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    mixed = mix_sources(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible shuffle of all documents into 40 shards of equal row counts."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (utf8_size(F.col("text")) + 16).alias("size"), F.crc32(text).alias("text_crc32"))
    placed = assign_shards(rows, shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of identical texts that each document belongs to, and the document that stays."""
    return text_groups(read_table(spark, folder, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is junk or abuse, and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge(docs, train_quality(docs, read_table(spark, folder, "labels").select("doc_id", "toxic")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the documents."""
    docs = read_table(spark, folder, "documents")
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    model = train(docs.where(part != 2).select("text", "lang"))
    return identify(docs, model, (part == 2).alias("held_out"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"), words=3, similarity=0.85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return nearest(read_table(spark, folder, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without strings of 200 bytes that occur more than once."""
    docs = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), length=200)
    return docs.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def joined_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that links over 85 percent of their four-word shingles connect."""
    return similar_groups(read_table(spark, folder, "documents").select("doc_id", "text"), words=4, similarity=0.85)


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged to train filling in its middle, with digests of the result and of the text restored from it."""
    made = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    return audit_filters(read_table(spark, folder, "documents").select("doc_id", "text", "source"),
                         read_table(spark, folder, "labels").select("doc_id", "quality", "toxic"))
