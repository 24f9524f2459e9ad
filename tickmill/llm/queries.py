"""The corpus operators applied to a folder of tables, one function per job."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmill.llm import (contamination, merkle, near_dedup, packing, personal_data, quality, secret_scan,
                          sharding, suffix_dedup, top_k, toxicity, turn_trie,
                          url_trust)
from tickmill.llm.common import read_table

#: What the crawl's owner decided by hand; all other pages are judged by the hosts' links.
URL_RULES = (url_trust.Rule("block", "net", "/"), url_trust.Rule("allow", "example.net", "/en/"),
             url_trust.Rule("block", "example.com", "/de/"), url_trust.Rule("allow", "org", "/fr/"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return url_trust.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of every document: 4-word shingles, at most 4 differing bits."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), 4, 4)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 100 bytes and more that also start earlier."""
    return suffix_dedup.remove_repeated(read_table(spark, tables_dir, "documents"), 100)


def span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts per known kind, a digest of the known spans, and all spans as text.

    `found` has doc_id and spans; a span reads kind:start:end, and spans are joined by commas.
    """
    known = F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"],
                                                                     s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: known formats, and strings the character models call random."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ratios = secret_scan.likelihood_ratios(
        secret_scan.transition_counts(secret_scan.labelled_strings(docs)))
    return span_report(docs.select("doc_id", secret_scan.secret_spans(ratios).alias("spans")),
                       secret_scan.KINDS[:-1])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: known formats, and tokens linked to them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    weights = personal_data.train(docs)
    return span_report(docs.select("doc_id", personal_data.personal_spans(weights).alias("spans")),
                       personal_data.KINDS[:-1])


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                     size: int = 2048) -> DataFrame:
    """All documents as pieces of token sequences that keep the corpus's mixture of sources.

    The tokenizer folder defaults to the environment variable TOKENIZER_DIR.
    """
    return packing.pack(read_table(spark, tables_dir, "documents"),
                        tokenizer_dir or os.environ["TOKENIZER_DIR"], size)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of 10 and more benchmark words.

    near_items lists the items of which 10 consecutive words stand in the document in order, with at
    most 3 others among them: passages that a word or two were added to.
    """
    found = contamination.contaminated_words(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"),
        read_table(spark, tables_dir, "benchmark"), 10, slop=3)

    def joined(items: str):
        return F.array_join(F.array_sort(F.transform(items, lambda i: i.cast("string"))), ",")

    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(joined("hit_items").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"), joined("near_items").alias("near_items"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard and slot; the shards' row counts differ by one at most."""
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return (sharding.assign_shards(rows, "doc_id", shards)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def nearest_vectors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k highest inner products of every hundredth vector with all other vectors."""
    vectors = top_k.integer_vectors(read_table(spark, tables_dir, "embeddings"))
    return top_k.search_top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, k)


def held_out(parts: int = 3, part: int = 1, doc_id: str = "doc_id"):
    """Documents kept out of training: one part of several, by the checksum of the id's text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def quality_model(docs: DataFrame, spark: SparkSession, tables_dir: str) -> quality.AdditiveModel:
    """A quality model of `docs` learned from the labels that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return quality.train(docs, labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, with the mark of those the model never saw labelled."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality_model(docs, spark, tables_dir)
    return (docs.select("doc_id", held_out().alias("held_out"),
                        quality.quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with the mark of those the model never saw labelled."""
    docs = read_table(spark, tables_dir, "documents")
    unseen = held_out(5, 0)
    labels = read_table(spark, tables_dir, "labels").where(~unseen)
    model = toxicity.train(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return (docs.select("doc_id", unseen.alias("held_out"),
                        toxicity.toxicity_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def branched_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that start like the first of their five.

    Conversation c takes its first turns from conversation c - c % 5, as many as the checksum of its
    number says (0 to 8), and continues with its own turns after them.
    """
    taken = (F.crc32(F.col("conv_id").cast("string")) % 9).cast("int")
    firsts = turns.where(F.col("conv_id") % 5 == 0).select(
        F.col("conv_id").alias("first_id"), F.slice("turns", 1, 8).alias("first_turns"))
    own = F.slice("turns", taken + 1, F.greatest(F.size("turns"), F.lit(1)))
    start = F.slice("first_turns", F.lit(1), taken)
    return (turns.join(firsts, F.col("conv_id") - F.col("conv_id") % 5 == F.col("first_id"), "left")
            .select("conv_id", F.when(F.col("first_id").isNull(), own)
                    .otherwise(F.concat(start, own)).alias("turns")))


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix trie of all conversations, rebuilt so that they branch off from each other."""
    turns = turn_trie.turn_sequences(read_table(spark, tables_dir, "conversations"))
    return turn_trie.prefix_trie(branched_conversations(turns))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf, subroot, root and proof of every document, and which of them fail after tampering.

    A fifth of the documents, by the checksum of their id, are checked with their text in lower case:
    the root that follows from them differs as soon as a single letter did.
    """
    def leaf(text):
        return merkle.row_hash(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", leaf(F.col("text")).alias("leaf"),
        F.when(tampered, leaf(lowered)).alias("tampered_leaf"))
    proven = merkle.proven_rows(leaves, "source", "doc_id", "leaf")
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    return (proven.select(
        "doc_id", "leaf", "subroot", "root", merkle.sha256_text(siblings).alias("proof_sha256"),
        merkle.folded(F.coalesce("tampered_leaf", "leaf"), F.col("steps")).alias("folded_root"))
        .withColumn("verified", F.col("folded_root") == F.col("root")))
