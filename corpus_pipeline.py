"""Five-stage pipeline that turns raw documents into packed training sequences.

Quality filtering runs first so that the only retained copy of a duplicate line is not in a rejected document. Line
deduplication runs before near-duplicate detection so that boilerplate does not make distinct documents look similar.
Decontamination runs on the final text.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. All but
the last preserve their input columns. The first stage drops null or empty text, the third removes duplicate rows, and
every stage accepts an empty DataFrame.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from reelwright.llm.decontamination import drop_contaminated
from reelwright.llm.line_dedup import drop_shared_lines
from reelwright.llm.packing import assign_pieces, with_offsets
from reelwright.llm.quality import drop_low_quality, learn_quality_rules
from reelwright.llm.simhash import drop_near_duplicates
from reelwright.llm.tokenizing import Vocabulary
from reelwright.sources import folders
from reelwright.sources.scratch import (
    freeing_shuffles,
    materialize,
    new_folder,
    short_lived,
)
from reelwright.sources.tables import read_table

logger = logging.getLogger(__name__)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the rules learned from labelled documents."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in its first document, and recompute ``n_chars``."""
    deduped_df = drop_shared_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length("text").cast("long"))
    return deduped_df.select(row.alias("row")).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each SimHash group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, checksum and position in a 2,048-token sequence."""
    chunks_df = with_offsets(
        assign_pieces(docs, Vocabulary.from_file(end_id=1), window=2048)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_dir = new_folder(spark, name)
        with short_lived(spark), freeing_shuffles(spark):
            docs = materialize(stage(spark, docs, sf_dir), output_dir)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage to ``<work_dir>/<stage>`` so that an interrupted job can resume.

    A checkpoint appears only once its stage completes. The first stage without one is run, as are all later stages.
    Checkpoints are not validated against the input tables, so use a new ``work_dir`` when the input changes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for index, (name, stage) in enumerate(STAGES):
        checkpoint = folders.ReplaceableFolder(spark, f"{work_dir}/{name}")
        if not folders.exists(spark, checkpoint.location):
            for downstream, _ in STAGES[index + 1 :]:
                folders.move_to_archive(
                    spark,
                    f"{work_dir}/{downstream}",
                    f"{work_dir}/{downstream}.replaced",
                )
            with checkpoint.replacing() as staging_dir, short_lived(
                spark
            ), freeing_shuffles(spark):
                stage(spark, docs, sf_dir).write.parquet(staging_dir)
        docs = spark.read.parquet(checkpoint.location)
        logger.info("Stage %s gave %d rows", name, docs.count())
    return docs
