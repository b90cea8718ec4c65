"""Persist fitted models as Parquet tables, so that successive batches are scored with the same model.

All I/O goes through Spark's readers and writers, so any file system can be used and loading a model never executes code
from it. Models are never overwritten: the output folder must not exist.
"""

from dataclasses import asdict, astuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from reelwright.llm.decision_lists import Condition, DecisionList, Rule
from reelwright.llm.subwords import SubwordClassifier, SubwordFeaturizer

_RULES_SCHEMA = """place int, conditions array<struct<statistic: string, above: boolean, threshold: double>>, matched long,
    precision double"""


def write_decision_list(
    spark: SparkSession, decision_list: DecisionList, folder: str
) -> None:
    """Write one row per rule with its list position (``place``), ``conditions`` and training metrics."""
    rows = [
        (position, *astuple(rule)) for position, rule in enumerate(decision_list.rules)
    ]
    spark.createDataFrame(rows, _RULES_SCHEMA).coalesce(1).write.parquet(folder)


def read_decision_list(spark: SparkSession, folder: str) -> DecisionList:
    """Load a decision list saved by :func:`write_decision_list`."""
    rows = spark.read.parquet(folder).orderBy("place").collect()
    rules = (
        Rule(
            tuple(Condition(*fields) for fields in row.conditions),
            row.matched,
            row.precision,
        )
        for row in rows
    )
    return DecisionList(tuple(rules))


def write_classifier(
    spark: SparkSession, model: SubwordClassifier, folder: str
) -> None:
    """Write the ``embeddings`` table (one row per used hash bucket), then the single-row ``softmax`` table."""
    vectors = pa.FixedSizeListArray.from_arrays(
        model.embeddings.ravel(), len(model.output)
    )
    params = asdict(model.subwords) | {
        "output": model.output.tolist(),
        "bias": model.bias.tolist(),
    }
    tables = {
        "embeddings": pa.table(
            {"bucket": model.buckets, "vector": vectors.cast(pa.list_(pa.float32()))}
        ),
        "softmax": pa.Table.from_pylist([params]),
    }
    for name, table in tables.items():
        spark.createDataFrame(table).coalesce(1).write.parquet(f"{folder}/{name}")


def read_classifier(spark: SparkSession, folder: str) -> SubwordClassifier:
    """Load a classifier saved by :func:`write_classifier`. Its size is bounded by the number of hash buckets."""
    params = spark.read.parquet(f"{folder}/softmax").first()
    embeddings = spark.read.parquet(f"{folder}/embeddings").toArrow().sort_by("bucket")
    return SubwordClassifier(
        SubwordFeaturizer(params.shortest, params.longest, params.hash_bits),
        embeddings["bucket"].to_numpy(),
        embeddings["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(params.output)),
        np.array(params.output),
        np.array(params.bias),
    )
