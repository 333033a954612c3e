"""Named queries that run each corpus operator over its whole table.

Every query takes ``(spark, root)``, where ``root`` holds ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import (bucket_digest, decontamination, fill_in_middle, html_text, language, line_dedup, masked_lm,
                          near_duplicates, packing, repetition, secret_scan, toxicity, whitening)
from tierline.llm.components import stored
from tierline.llm.row_order import with_next


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _held_out() -> Column:
    """A quarter of the documents, by a checksum of their id, is never learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def repetition_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition figures of every document, and whether it is kept."""
    judged = repetition.repetition_rules(_table(spark, root, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "longest_repeat", "covered_words", "repeat_spans")


def toxicity_model(spark: SparkSession, root: str) -> toxicity.FactorizationMachine:
    """Train on the labelled documents that are not held out."""
    return toxicity.fit_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels").where(~_held_out()))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; 1 is predicted from 0.3 on."""
    scored = toxicity.with_toxicity(_table(spark, root, "documents").select("doc_id", "text"), toxicity_model(spark, root), "score")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    documents = _table(spark, root, "documents")
    model = language.fit_languages(documents.where(~_held_out()))
    return (language.predict_language(documents, model)
            .select("doc_id", _held_out().alias("held_out"), "lang_pred", "score"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(_table(spark, root, "pages"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind and the places where they stand."""
    found = secret_scan.find_secrets(_table(spark, root, "documents"))
    base = F.filter("secrets", lambda span: span["kind"] != "random")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(places(base), 256).alias("base_sha256"),
                        places(F.col("secrets")).alias("spans"), count("random"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 1,024 to 8,192 tokens."""
    return packing.pack_sequences(_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, root, "documents"), shingle=3, distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the passages they share."""
    return decontamination.benchmark_matches(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    documents = _table(spark, root, "documents")
    return masked_lm.score_texts(documents, masked_lm.fit_masked_model(documents))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the lines removed that occur, or nearly occur, earlier."""
    return line_dedup.drop_repeated_lines(_table(spark, root, "documents"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and how alike it is to an edited copy and to the next document.

    The edited copy has its second half replaced by the beginning of the next document.
    """
    documents = _table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = with_next(documents.withColumn("mark", bucket_digest.fingerprint(F.col("text"))), "doc_id", ["text", "mark"])
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = (marked.withColumns({"n_chars": size.cast("long"), "edited": F.concat(F.left("text", size - half), F.left("next.text", half))})
              .withColumn("edited_mark", bucket_digest.fingerprint(F.col("edited"))))
    return edited.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                         F.lower(F.hex("mark")).alias("fingerprint"), F.lower(F.hex("edited_mark")).alias("edited_fingerprint"),
                         bucket_digest.likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
                         bucket_digest.likeness(F.col("mark"), F.col("next.mark")).alias("near_next"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first sixteen whitened components of every embedding, one row for each.

    Embeddings are measured in steps of 1/64. Equal ones count once in the covariance. Those
    that are null, hold a null or infinite entry, or are not as long as most are left out.
    """
    usable = F.forall("embedding", lambda entry: entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < float("inf")))
    steps = F.transform("embedding", lambda entry: (F.floor(entry.cast("double") * 64) + 1_000_000).cast("long"))
    rows = _table(spark, root, "embeddings").where(F.coalesce(usable, F.lit(False))).select("vec_id", steps.alias("steps"))
    distinct = stored(rows.select(F.col("steps").alias("vector")).distinct(), "distinct-embeddings")
    common = distinct.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    rows = rows.where(F.size("steps") == size)
    model = whitening.fit_whitening(distinct.where(F.size("vector") == size), size)
    n = F.lit(model.n).cast("long")
    sums = F.array(*[F.lit(int(total)).cast("long") for total in model.sums]).cast("array<long>")
    apart = F.zip_with("steps", sums, lambda step, total: (n * step - total) * (n * step - total))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, square: total + square)
    explained = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    return (rows.select("vec_id", deviation.alias("deviation"), whitening.whitened(F.col("steps"), model).alias("whitened"))
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), n.alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def fill_in_middle_texts(spark: SparkSession, root: str) -> DataFrame:
    """How every document is cut and rearranged for fill-in-the-middle training."""
    moved = fill_in_middle.fill_in_middle(_table(spark, root, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return moved.select("doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
                        digest(F.col("output")).alias("output_sha256"),
                        digest(fill_in_middle.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
