"""Prepare a document corpus for language-model training.

Each stage takes ``(spark, docs, root)`` and returns what it keeps of ``docs``;
``run`` writes every stage's result to the shared folder and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import drop_contaminated
from starmart.llm.language import UNDETERMINED, identify_language, learn_profiles
from starmart.llm.mixing import mix_sources
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.personal_data import mask_personal_data
from starmart.llm.storage import stored
from starmart.session import table_path

# A text whose language leads all others by this much in score is not in the language it is labelled with.
CLEAR_LEAD = 0.15


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without any letter, whose language nothing can tell; fill in missing languages and mend wrong ones."""
    language = identify_language(F.col("text"), learn_profiles(docs))
    found = docs.select(F.struct(*docs.columns).alias("doc"), language.alias("found"))
    # Without a single labelled document there is no language to give; letters still tell text from noise.
    known = found.filter((F.col("found.lang") != UNDETERMINED) | F.col("doc.text").rlike(r"\p{L}"))
    clear = F.when(F.col("found.lead") >= CLEAR_LEAD, F.col("found.lang"))
    lang = F.coalesce(clear, "doc.lang", F.nullif("found.lang", F.lit(UNDETERMINED)))
    return known.select(F.col("doc").withField("lang", lang).alias("doc")).select("doc.*")


def drop_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group with 80 % of 5-word shingles in common."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of ``<root>/benchmark.parquet``."""
    return drop_contaminated(docs, spark.read.parquet(table_path(root, "benchmark")))


def mask_persons(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind, and update the text's length."""
    masked = docs.withColumn("text", mask_personal_data(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents until every source has its target share of words."""
    return mix_sources(docs)


STAGES = [
    ("language ID", identify_languages),
    ("near duplicates", drop_duplicates),
    ("benchmark decontamination", decontaminate),
    ("personal data", mask_persons),
    ("source mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``<root>/documents.parquet``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
