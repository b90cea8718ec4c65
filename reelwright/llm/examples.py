"""Draw a size-limited sample of labelled texts for training a classifier."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    when,
)

from reelwright.llm.documents import KEY, key_columns, text_or_empty
from reelwright.sources.scratch import store

_SAMPLING_HASH_RANGE = 1 << 53


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of texts and total text bytes in a sample. Each label gets half of each limit."""

    texts: int
    total_bytes: int


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> DataFrame:
    """Return a hash-based stratified sample of distinct, untruncated texts with their 0/1 ``label`` and ``text_key``.

    ``labels`` must have ``doc_id`` and the column named by ``label_col``. Null ids and labels other than 0 or 1 are
    ignored. Conflicting labels for an id or a text are resolved by majority vote, and ties are dropped. Texts larger
    than 5% of the byte limit are also dropped. The sample does not depend on row order.
    """
    votes = labels.select(
        col("doc_id").cast("long").alias("doc_key"),
        col(label_col).try_cast("int").alias("label"),
    )
    by_id = (
        votes.filter(col("label").isin(0, 1))
        .groupBy("doc_key")
        .agg(avg("label").alias("vote"))
    )
    labelled = docs.select(
        *key_columns(), octet_length(text_or_empty()).alias("bytes")
    ).join(by_id, "doc_key")
    by_text = labelled.groupBy("text_key", "bytes").agg(
        F.min("doc_key").alias("doc_key"), avg("vote").alias("vote")
    )
    resolved = by_text.filter(col("vote") != 0.5).withColumn(
        "label", F.round("vote").cast("int")
    )
    eligible = resolved.filter(col("bytes") <= limits.total_bytes / 20)
    cost = greatest(lit(2 / limits.texts), col("bytes") * 2.0 / limits.total_bytes)
    total_costs = {
        f"cost_{label}": F.sum(when(col("label") == label, col("cost")))
        for label in (0, 1)
    }
    pool = store(eligible.select(*KEY, "label", cost.alias("cost")), **total_costs)

    # A text's cost is its fraction of the tighter limit. Sampling targets a total of 1 per label; the loop enforces it.
    fractions = array(*(lit(1 / (pool.metrics[name] or 1)) for name in total_costs))
    sampled = pool.rows.filter(
        pmod("text_key", lit(_SAMPLING_HASH_RANGE))
        < fractions[col("label")] * _SAMPLING_HASH_RANGE
    )
    selected, cost_by_label = [], [0.0, 0.0]
    for doc_key, text_key, label, text_cost in sorted(
        sampled.collect(), key=lambda row: row.text_key
    ):
        if cost_by_label[label] + text_cost <= 1 + 1e-9:
            cost_by_label[label] += text_cost
            selected.append((doc_key, text_key, label))
    columns = np.array(selected, np.int64).reshape(-1, 3).T
    keys = docs.sparkSession.createDataFrame(
        pa.table(list(columns), names=[*KEY, "label"])
    )
    texts = docs.select(*key_columns(), text_or_empty().alias("text")).join(
        broadcast(keys), KEY
    )
    return texts.select("text_key", "text", "label").distinct()
