"""Jobs over the landed tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``documents`` holds ``doc_id, text, lang, source, n_chars``, ``labels`` some ids with
``quality`` and ``toxic``, ``embeddings`` ``vec_id, embedding``.  Tokenizer files are read from
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcast.llm import (close_vectors, filter_audit, language_id, line_dedup, line_quality, packing, piece_lattice,
                          similar_documents, token_counts, token_store, toxicity, vector_search)
from tourcast.session import shared_dir
from tourcast.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = toxicity.held_out(F.col("doc_id"), 4, 2)
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules and the verdict on every document."""
    judged = line_quality.judge_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])


def document_token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the ids of all documents to a token store and lists the documents found in it."""
    path = shared_dir(spark, "tokens")
    token_store.write_tokens(read_table(spark, tables_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return token_store.read_documents(spark, path)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and their original offsets."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeats(docs)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, by the best path through each word's lattice."""
    pieces = piece_lattice.piece_table(spark, _tokenizer("piece_bpe_32k.model"))
    encoded = piece_lattice.encode(read_table(spark, tables_dir, "documents"), pieces)
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4,096 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def _toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Scores of ``docs``; a fifth of the labelled documents is held out from training."""
    labels = read_table(spark, tables_dir, "labels").where(~toxicity.held_out(F.col("doc_id"), 5, 0))
    return toxicity.score(docs, toxicity.fit(docs, labels))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    scored = _toxicity(spark, read_table(spark, tables_dir, "documents"), tables_dir)
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 90 percent on three-word shingles."""
    return similar_documents.link_similar(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def close_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors of one label linked by a cosine of 0.93."""
    return close_vectors.link_close(read_table(spark, tables_dir, "embeddings"), cosine=0.93)


def filter_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove from each source, in every order."""
    failures = filter_audit.failures(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return filter_audit.audit_orders(failures)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents not scored as toxic."""
    toxic = _toxicity(spark, docs, tables_dir).where("score >= 0.5").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the quality rules, with the lines that failed removed."""
    kept = line_quality.judge_lines(docs).where("quality.kept").withColumn("text", F.col("quality.clean_text"))
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one of least id.

    Of rows equal in id and text one stays.  Documents without an id are not compared with others.
    """
    groups = similar_documents.link_similar(docs.where("doc_id IS NOT NULL"))
    others = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without passages that an earlier one holds; those left empty go."""
    left = line_dedup.remove_repeats(docs).where(F.col("text").rlike(r"[^ \t-\r]"))
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of the remaining documents lies in the training sequences."""
    return packing.pack_documents(docs, _tokenizer("word_bpe_49k.json"))
