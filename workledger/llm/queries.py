"""Jobs that run each operator over the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workledger.llm import (
    byte_bpe, chat, conversation_repair, decontamination, embedding_join, grammar_store, ngram_join, partial_matching, personal_data,
    quality_model, quality_rules, substring_dedup, whitening)
from workledger.llm.texts import new_folder

ACCEPTED = 0.3  # least quality score of a document worth keeping


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a grammar-compressed token store and report each one as read back."""
    path = new_folder(spark, "tokens")
    grammar_store.write_store(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    return grammar_store.read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents by byte-level BPE, decode them, and report digests of both."""
    ranks = byte_bpe.rank_file(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    tokens = byte_bpe.decode(byte_bpe.encode(table(spark, root, "documents"), ranks), ranks)
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat benchmark items; contaminated from a twentieth of their words on."""
    found = decontamination.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(names.cast("binary"), 256).alias("items_sha256"), contaminated().alias("contaminated"))


def contaminated() -> F.Column:
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages that occur earlier."""
    cut = substring_dedup.remove_repeats(table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), each a chain of replies, and report them as read back."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = conversations.select(
        F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("node"), "role", "text",
        F.lit(0.0).alias("score")).withColumn("parent", F.col("node") - 1)
    made = chat.format_trees(messages)
    back = chat.read_back(made).select("tree", "leaf", "turns", "trained")
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("trained", "")
    sizes = made.select(F.col("tree").alias("of"), F.col("leaf").alias("last"), F.length("formatted").cast("long").alias("formatted_chars"))
    return back.join(sizes, F.col("tree").eqNullSafe(F.col("of")) & (F.col("leaf") == F.col("last"))).select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 90 % of their 3-word runs."""
    found = ngram_join.near_copies(table(spark, root, "documents"), shingle=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id")


def share_of_ids(parts: int) -> F.Column:
    """A lasting random part, from 0 to parts - 1, for each doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents, by a model fitted to four fifths of the labelled ones."""
    docs = table(spark, root, "documents")
    held_out = share_of_ids(5) == 0
    model = quality_model.train(docs, table(spark, root, "labels"), ~held_out)
    return quality_model.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= ACCEPTED).cast("int").alias("predicted"))


def weighed_rules(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the voting quality rules on all documents."""
    return quality_rules.judge(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good")


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood of all documents under a model of four fifths of them."""
    return partial_matching.score(table(spark, root, "documents"), share_of_ids(5) == 1)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    found = personal_data.find_personal_data(table(spark, root, "documents"))

    def told(spans: F.Column) -> F.Column:
        place = F.array(*map(F.lit, personal_data.KINDS))
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.array_position(place, s["kind"]).alias("place"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    kinds = F.transform("base", lambda s: s["kind"])
    numbers = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *numbers, F.sha2(told(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        told(F.concat("base", "learned")).alias("spans"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of all embeddings along their four directions of most spread."""
    return whitening.whiten(table(spark, root, "embeddings"), components=4)


def embedding_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more; the first of each group is kept."""
    found = embedding_join.near_copies(table(spark, root, "embeddings"), cosine=0.9)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """Faults of conversations (conv_id, turn, role, text), their cheapest repair and the digest of what it gives."""
    report, messages = conversation_repair.repair(conversations)
    made = conversation_repair.digests(messages).withColumnRenamed("conv_id", "of")
    return report.join(made, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
