"""End-to-end CLI tests on synthetic text, feeding each command's output into the next."""

import random

import pytest

from reelwright.llm.__main__ import main
from reelwright.llm.token_files import read_token_files
from tests.llm.corpus import documents, unpack_ids, generate_text
from tests.support import assert_rows, make_df


def test_commands_process_corpus_end_to_end(spark, tmp_path, plain_ids):
    first_text, second_text, benchmark_text, shared_passage = (
        generate_text(random.Random(seed), 50) for seed in range(4)
    )
    texts = [
        f"{first_text}\nAll rights reserved",
        f"{second_text} kim@example.org<{shared_passage}>\nAll rights reserved",
    ]
    texts += [
        benchmark_text,
        "too short",
        texts[0].replace(" ", "  "),
        f"{first_text[::-1]}({shared_passage})",
    ]
    documents(spark, enumerate(texts)).write.parquet(str(tmp_path / "raw"))
    make_df(spark, [(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels")
    )
    make_df(spark, [(1, benchmark_text)], "item_id long, text string").write.parquet(
        str(tmp_path / "items")
    )

    def run_command(command, source, *options):
        main(
            [
                command,
                f"--input={tmp_path / source}",
                f"--output={tmp_path / command}",
                *options,
            ]
        )
        return command

    source = run_command("filter-quality", "raw", f"--labels={tmp_path}/labels")
    source = run_command("score-toxicity", source, f"--labels={tmp_path}/labels")
    for command in (
        "mask-personal-data",
        "dedup-lines",
        "dedup-documents",
        "dedup-substrings",
    ):
        source = run_command(command, source)
    source = run_command("decontaminate", source, f"--benchmark={tmp_path}/items")
    expected = {
        0: texts[0],
        1: f"{second_text} [redacted]<>",
        5: f"{first_text[::-1]}()",
    }
    assert_rows(
        spark.read.parquet(str(tmp_path / source)).select("doc_id", "text"),
        expected.items(),
    )

    token_rows = read_token_files(
        spark, str(tmp_path / run_command("write-tokens", source, "--end-id=1"))
    ).collect()
    assert {row.doc_id: unpack_ids(row.ids) for row in token_rows} == {
        doc_id: plain_ids(text) for doc_id, text in expected.items()
    }
    (sequence,) = spark.read.parquet(
        str(tmp_path / run_command("pack", source, "--end-id=1"))
    ).collect()
    assert (sequence.n_tokens, len(sequence.ids)) == (
        sum(row.n_tokens for row in token_rows),
        4 * 2048,
    )


@pytest.mark.parametrize("command", ["filter-quality", "score-toxicity"])
def test_saved_model_reproduces_training_run_predictions(spark, tmp_path, command):
    rows = [
        (
            i,
            generate_text(random.Random(i), 20) + " #blockhead#" * (i % 2),
            1 - i % 2,
            i % 2,
        )
        for i in range(60)
    ]
    make_df(
        spark, rows, "doc_id long, text string, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/docs")
    common_args = [command, f"--input={tmp_path}/docs"]
    with pytest.raises(SystemExit):
        main([*common_args, f"--output={tmp_path}/none"])
    main(
        [
            *common_args,
            f"--output={tmp_path}/first",
            f"--model={tmp_path}/model",
            f"--labels={tmp_path}/docs",
        ]
    )
    main([*common_args, f"--output={tmp_path}/second", f"--model={tmp_path}/model"])
    second_run_df = spark.read.parquet(f"{tmp_path}/second")
    assert_rows(second_run_df, spark.read.parquet(f"{tmp_path}/first"))
    accepted_df = (
        second_run_df.filter("predicted = 0")
        if command == "score-toxicity"
        else second_run_df
    )
    assert_rows(accepted_df.select("doc_id"), zip(range(0, 60, 2)))


def test_link_chats_builds_transcript_from_messages(spark, tmp_path):
    rows = [(1, 1, "user", "Ready?"), (2, 2, "assistant", "> Ready?\nYes.")]
    make_df(
        spark, rows, "message_id long, sent_at long, role string, text string"
    ).write.parquet(f"{tmp_path}/mail")
    main(["link-chats", f"--input={tmp_path}/mail", f"--output={tmp_path}/chats"])
    chats = spark.read.parquet(f"{tmp_path}/chats").select("text")
    assert_rows(chats, [("<|user|>\nReady?<|end|>\n<|assistant|>\nYes.<|end|>\n",)])
