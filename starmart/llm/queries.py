"""Jobs over the text tables: ``(spark, root) -> DataFrame``, reading ``<root>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    outliers,
    pages,
    personal_data,
    pieces,
    quality,
    scoring,
    secret_scan,
    whitening,
)
from starmart.llm.spans import joined_spans, of_kinds
from starmart.session import new_work_dir, table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _part(column: str, parts: int) -> Column:
    """Fixed part of the rows that an id belongs to, to hold some out from training."""
    return F.crc32(F.col(column).cast("string")) % parts


def _digest(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """Number of spans per kind, and a checksum of their positions."""
    counts = [F.size(of_kinds(spans, kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds]
    return [*counts, F.sha2(joined_spans(of_kinds(spans, *kinds)), 256).alias("base_sha256")]


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of each document under links of 80 % shared 2-word shingles; one document per group is kept."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, root, "documents"), shingle_words=2, percent=80)
    return groups.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, its place and the similarity."""
    return decontamination.find_benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document; a fifth of the documents is held out from the profiles."""
    docs = _table(spark, root, "documents")
    held_out = _part("doc_id", 5) == 0
    profiles = language.learn_profiles(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify_language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document, from one scan per distinct text."""
    found = secret_scan.scan_history(_table(spark, root, "documents"), new_work_dir(spark, "secret-ledger"))
    spans = F.col("spans")
    return found.select("doc_id", *_digest(spans, secret_scan.KINDS), joined_spans(spans).alias("spans"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix with source weights 5, 2 and 1 takes from each document."""
    plan = mixing.mix_plan(_table(spark, root, "documents"))
    taken = (F.col("size") * F.col("copies")).cast("bigint").alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", taken)


def document_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document and whether quality rules keep it."""
    return outliers.judge_quality(_table(spark, root, "documents"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts, a checksum and all positions."""
    docs = _table(spark, root, "documents")
    found = docs.select("doc_id", personal_data.find_personal_data(F.col("text")).alias("spans"))
    spans = F.col("spans")
    return found.select("doc_id", *_digest(spans, personal_data.BASE_KINDS), joined_spans(spans).alias("spans"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page, without menus, adverts and other surroundings."""
    table = _table(spark, root, "pages")
    labeller = pages.learn_labeller(table)
    texts = table.select("page_id", "url", pages.extract_main_text(F.col("html"), labeller).alias("text"))
    return texts.select("*", F.length("text").cast("bigint").alias("n_chars"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability of good quality per document; a third of the labels is held out from training."""
    docs = _table(spark, root, "documents")
    held_out = _part("doc_id", 3) == 1
    model = quality.learn_quality(docs, _table(spark, root, "labels").filter(~_part("doc_id", 3).eqNullSafe(1)))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of each document under the counts of all others."""
    return scoring.score_documents(_table(spark, root, "documents"))


def document_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of each document, with checksums of their ids and of the text decoded from them.

    The model is ``piece_bpe_32k.model`` in the folder ``tokenizers``, by default that of TOKENIZER_DIR.
    """
    model = pieces.read_model(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = F.col("ids")
    encoded = _table(spark, root, "documents").select("doc_id", pieces.encode_text(F.col("text"), model).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(pieces.decode_ids(ids, model), 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of each embedding on the four leading components, in standard deviations."""
    vectors = _table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    whitened = whitening.whitened_vectors(vectors, components=4)
    deviation = F.col("deviation").try_cast("bigint")
    return whitened.withColumn("deviation", deviation).withColumnRenamed("id", "vec_id")
