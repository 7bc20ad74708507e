"""Corpus queries over a folder of Parquet tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm import (byte_pair, html_text, licenses, metric_search, mixing, near_duplicates,
                          packing, personal_data, quality, repeated_text_removal, toxicity,
                          whitening)
from tripwise.llm.storage import stored


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products for every vector whose id is divisible by 50."""
    return metric_search.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and digests of the personal data in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.judge_candidates(stored(
        personal_data.find_candidates(docs).drop("text"), "personal-data"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] != "other")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    out = byte_pair.encode_texts(docs, byte_pair.default_rank_path(), decoded="decoded")
    return out.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                      byte_pair.ids_digest(F.col("tokens")).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Exact and fuzzy license notices in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found, exact, fuzzy = (F.col(c) for c in ("licenses", "licenses.exact", "licenses.fuzzy"))

    def labels(*columns):
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")

    close = F.array_max(F.transform(fuzzy, lambda x: 1.0 - x["edits"] / (
        2.0 * (licenses.EDITS + 1))))
    return licenses.find_licenses(docs).select(
        "doc_id", found["n_words"].alias("n_words"), F.size(exact).cast("long").alias("n_base"),
        F.array_min(exact["first"]).cast("long").alias("first_word"),
        F.array_max(exact["first"]).cast("long").alias("last_word"),
        labels(exact["label"]).alias("base_labels"),
        labels(exact["label"], fuzzy["label"]).alias("labels"),
        F.when(F.size(exact) > 0, 1.0).otherwise(F.coalesce(close, F.lit(0.0))).alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, whether it fails the base rules, and the verdict."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    stats = stored(quality.text_statistics(docs).drop("text"), "text-statistics")
    good = quality.quality_probability(quality.fit_quality(stats))
    return stats.select("doc_id", *quality.STATS[:5], quality.base_failed().alias("base_failed"),
                        (~quality.base_failed() & (good >= 0.5)).alias("kept"),
                        good.alias("probability"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes from every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), (F.col("_size") * F.col("_copies")).alias("taken"))


def held_out(doc_id: str = "doc_id"):
    """One document in five, by its id; their labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model of the labels that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out())
    model = toxicity.fit_toxicity(toxicity.labelled_texts(docs, labels))
    return docs.select("doc_id", held_out().alias("held_out"),
                       toxicity.toxicity_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeated_text_removal.remove_repeated(docs).select(
        "doc_id", "rest.n_bytes", "rest.n_removed", "rest.n_spans",
        F.sha2("rest.kept", 256).alias("kept_sha256"))


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading principal components, scaled to unit variance."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(rows)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, "
                                         "whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    return whitening.whiten(rows, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        "deviation", F.col("value").alias("whitened"), explained[F.col("place")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(docs, packing.default_tokenizer_path()).withColumn(
        "ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32",
                                       "sequence_id", "offset")
