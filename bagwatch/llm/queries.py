"""Corpus jobs over the tables of one folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bagwatch.llm.conversations import format_conversations, read_loss, read_turns
from bagwatch.llm.html_text import render_pages
from bagwatch.llm.licenses import license_report
from bagwatch.llm.mixing import mix_sources
from bagwatch.llm.piece_tokens import encode_texts
from bagwatch.llm.private_data import KINDS, private_spans
from bagwatch.llm.shingle_join import near_duplicates
from bagwatch.llm.tables import numbered, read_table
from bagwatch.llm.threshold_search import top_inner_products
from bagwatch.llm.token_packing import pack_documents
from bagwatch.llm.toxicity import learn_toxicity, score_toxicity
from bagwatch.llm.vector_forest import near_duplicate_vectors


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 90% or more."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, percent=90)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out quarter of them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_toxicity(documents.where(~held_out), read_table(spark, folder, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: personal data by kind, a digest of where it stands, and all spans to remove."""
    documents = numbered(read_table(spark, folder, "documents")).select("row", "given.doc_id", "given.text")
    spans, _ = private_spans(documents)
    kinds = [*KINDS, "term"]
    order = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    listed = F.sort_array(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind")))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    found = spans.groupBy("row").agg(*(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in kinds), listed.alias("listed"))
    counts = [F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in kinds]
    basic = F.filter("listed", lambda s: s["kind"] != "term")
    return documents.select("row", "doc_id").join(found, "row", "left").select(
        "doc_id",
        *counts[:-1],
        F.sha2(F.coalesce(written(basic), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(written(F.col("listed")), F.lit("")).alias("spans"),
        counts[-1],
    )


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in every document."""
    return license_report(read_table(spark, folder, "documents"))


def training_conversations(turns: DataFrame) -> DataFrame:
    """Conversations of ``turns(conv_id, turn, role, text)`` formatted for training, summed up by digests.

    The turns of a conversation answer one another in order.  All figures are
    read back from the formatted text.
    """
    order = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    chain = turns.withColumn("id", order).select(
        F.col("conv_id").alias("tree"), "id", (F.col("id") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text"
    )
    done = format_conversations(chain).withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "loss", read_loss(F.col("formatted"), F.col("loss_spans"))
    )
    written = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(written, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label that point almost the same way."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return render_pages(read_table(spark, folder, "pages"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of the SentencePiece ids of every document, and digest of the text they decode to."""
    encoded = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
