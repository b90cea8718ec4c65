"""Contract tests for all operators: empty input, column name collisions, task retries and native-only execution."""

import os
import random
import subprocess
import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelwright.llm.decontamination import drop_contaminated, mark_contamination
from reelwright.llm.line_dedup import drop_shared_lines
from reelwright.llm.packing import assign_pieces, with_offsets
from reelwright.llm.personal_data import find_personal_data
from reelwright.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from reelwright.llm.simhash import drop_near_duplicates, group_near_duplicates
from reelwright.llm.substring_dedup import remove_repeated_substrings
from reelwright.llm.token_files import read_token_files, write_token_files
from reelwright.llm.tokenizing import Vocabulary
from reelwright.llm.toxicity import score_toxicity, train_toxicity_model
from reelwright.sources.scratch import new_folder
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows

CONFLICTING_COLUMNS = """_doc_key _text_key _found _value _row _salt doc_key text_key count position start end first label
    size number ids line term kind value fingerprint kept score spans statistics n_words n_lines hits stretches
    a.b""".split()
TEXTS = [
    f"{generate_text(random.Random(seed), 60)}\nWrite to made.up@example.org"
    for seed in range(4)
]
ROWS = list(enumerate([*TEXTS, TEXTS[1], None]))


def make_labels(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"quality": col("doc_id") % 2, "toxic": col("doc_id") % 2})


def make_benchmark_items(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id = 0").withColumn("item_id", lit(7))


def stored_tokens(docs: DataFrame) -> DataFrame:
    output_dir = new_folder(docs.sparkSession, "tokens")
    write_token_files(docs, output_dir, Vocabulary.from_file(end_id=0))
    return read_token_files(docs.sparkSession, output_dir)


ANNOTATING_OPERATORS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, make_labels(docs))
    ),
    "quality": lambda docs: evaluate_quality(
        docs, learn_quality_rules(docs, make_labels(docs))
    ),
    "quality filter": lambda docs: drop_low_quality(
        docs, learn_quality_rules(docs, make_labels(docs))
    ),
    "leaks": lambda docs: mark_contamination(docs, make_benchmark_items(docs)),
    "leak filter": lambda docs: drop_contaminated(docs, make_benchmark_items(docs)),
    "substrings": remove_repeated_substrings,
    "near duplicates": group_near_duplicates,
    "near duplicate filter": drop_near_duplicates,
    "lines": drop_shared_lines,
    "personal data": find_personal_data,
}
OPERATORS = ANNOTATING_OPERATORS | {
    "token files": stored_tokens,
    "packing": lambda docs: with_offsets(
        assign_pieces(docs, Vocabulary.from_file(end_id=1))
    ).drop("offset"),
}


@pytest.fixture(scope="module")
def results(spark):
    """Yield a future per operator and input variant. Small jobs mostly wait, so several run concurrently."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    baseline_df = documents(spark, ROWS)
    variants = {
        "plain": baseline_df,
        "empty": documents(spark, []),
        "clashing": baseline_df.withColumns(
            {name: lit("mine") for name in CONFLICTING_COLUMNS}
            | {"void": lit(None).cast("int")}
        ),
        "dying": baseline_df.coalesce(1).mapInArrow(
            fail_first_attempt, baseline_df.schema
        ),
    }
    with ThreadPoolExecutor(5) as pool:
        yield {
            (name, variant): pool.submit(
                lambda operator, docs: operator(docs).toArrow(), operator, docs
            )
            for variant, docs in variants.items()
            for name, operator in OPERATORS.items()
        }
        pool.shutdown(cancel_futures=True)


def to_tuples(table):
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result_with_same_schema(results, name):
    baseline = results[name, "plain"].result()
    empty = results[name, "empty"].result()
    assert baseline.num_rows and not empty.num_rows
    assert (empty.schema.names, empty.schema.types) == (
        baseline.schema.names,
        baseline.schema.types,
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_without_affecting_results(results, name):
    baseline = results[name, "plain"].result()
    conflicting = results[name, "clashing"].result()
    assert_rows(
        to_tuples(conflicting.select(baseline.column_names)), to_tuples(baseline)
    )
    extra_columns = {
        name: "mine"
        for name in CONFLICTING_COLUMNS
        if name not in baseline.column_names
    } | {"void": None}
    for row in conflicting.drop_columns(baseline.column_names).to_pylist():
        assert row == (extra_columns if name in ANNOTATING_OPERATORS else {})


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(results, name):
    assert_rows(
        to_tuples(results[name, "dying"].result()),
        to_tuples(results[name, "plain"].result()),
    )


@pytest.mark.parametrize("name", ["leaks", "personal data", "lines"])
def test_native_operator_plans_have_no_python_or_cartesian_nodes(
    spark, results, monkeypatch, name
):
    for future in results.values():
        future.exception()
    step_dfs = []
    original_write = type(spark.range(0)).write
    monkeypatch.setattr(
        type(spark.range(0)),
        "write",
        property(lambda df: step_dfs.append(df) or original_write.fget(df)),
    )
    step_dfs.append(OPERATORS[name](documents(spark, ROWS)))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in step_dfs]
    assert len(plans) > 1
    assert not [
        plan
        for plan in plans
        for node in ("Python", "Pandas", "InArrow", "Cartesian")
        if node in plan
    ]
