"""Pipeline that turns raw documents into the token ids of a training mix.

Every stage takes the Spark session, the previous stage's documents and the data directory. All but
the last return input rows with the schema unchanged, so extra columns cannot cause name collisions.
Texts are never truncated, and empty input gives empty output. Each stage's result is checkpointed
to Parquet and read back, so losing an executor recomputes at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspan.llm.exact_dedup import drop_exact_duplicates
from fleetspan.llm.mixing import sample_mix
from fleetspan.llm.near_dedup import drop_near_duplicates
from fleetspan.llm.quality import drop_low_quality
from fleetspan.llm.queries import TRAINING_MIX, encode_with_digests, read_corpus_table
from fleetspan.runtime import new_scratch_path, scratch_scope
from fleetspan.sources.files import ManagedDirectories


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the word rules or fertility bands, including null and empty texts.

    Rows are evaluated independently, so duplicate rows get the same result. If the language is
    null, the script determines the fertility band.
    """
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id.

    Null and empty texts are equal, null ids sort last, and duplicate rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Null and empty texts form one cluster, rows with a null id are kept, and duplicate rows collapse
    to one.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix. A document appears once for each epoch that includes it.

    A null language or source is treated as ``unknown``, and null or empty texts are never sampled.
    Within a source and language, rows with the same id, or with a null id, are sampled together.
    """
    return sample_mix(docs, TRAINING_MIX)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode every row, returning its token ids and a digest for each direction.

    A null or empty text has no tokens. Duplicate rows and rows with a null id each produce their
    own output row. ``doc_id`` is the only input column returned.
    """
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Once a stage's output is written, its scratch tables and the previous output are deleted.
    """
    stage_dirs = ManagedDirectories(spark)
    docs = read_corpus_table(spark, sf_dir)
    previous_path = None
    for name, stage in STAGES:
        path = stage_dirs.claim(new_scratch_path(spark, name))
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        if previous_path:
            stage_dirs.discard(previous_path)
        docs = spark.read.schema(result.schema).parquet(path)
        previous_path = path
    return docs
