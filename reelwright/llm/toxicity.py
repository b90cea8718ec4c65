"""Score documents for toxicity with a bag-of-subwords classifier trained on labelled documents."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from reelwright.llm.batches import slice_texts_by_size, use_small_batches
from reelwright.llm.documents import with_derived_columns, text_or_empty
from reelwright.llm.examples import SampleLimits, sample_labelled_texts
from reelwright.llm.subwords import SubwordClassifier, SubwordFeaturizer, TrainingConfig

_BYTES_PER_BATCH = 8 << 20


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_limits: SampleLimits = SampleLimits(20_000, 48 << 20),
    featurizer: SubwordFeaturizer = SubwordFeaturizer(),
    config: TrainingConfig = TrainingConfig(),
) -> SubwordClassifier:
    """Train a classifier to predict the ``toxic`` column of ``labels`` from the text alone.

    Uses a deduplicated sample of full texts, bounded by ``sample_limits``; see :func:`sample_labelled_texts` for null,
    duplicate and conflicting labels. If no features are informative, every text scores roughly the sample's toxic rate,
    or 1/3 if the sample is empty.
    """
    examples = sample_labelled_texts(docs, labels, "toxic", sample_limits).collect()
    examples.sort(key=lambda row: row.text_key)
    return SubwordClassifier.fit(
        [row.text for row in examples],
        [row.label for row in examples],
        featurizer,
        config,
    )


def score_toxicity(
    docs: DataFrame, model: SubwordClassifier, *, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1, over the full text) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Requires no shuffle. Model size is bounded by the number of hash buckets, regardless of corpus size.

    Null texts and texts without words are scored from the model's bias alone. Scores depend only on the text, so ids
    may be null or duplicated. Empty input produces empty output. Other columns pass through, unless they share a name
    with an added column.
    """
    use_small_batches(docs.sparkSession)

    @arrow_udf("double")
    def predict_probabilities(texts: pa.Array) -> pa.Array:
        chunks = [
            model.probabilities(texts[rows].to_pylist())
            for rows in slice_texts_by_size(texts, _BYTES_PER_BATCH)
        ]
        return pa.chunked_array(chunks, pa.float64()).combine_chunks()

    return with_derived_columns(
        docs,
        predict_probabilities(text_or_empty()),
        lambda score: {"score": score, "predicted": (score >= threshold).cast("int")},
    )
