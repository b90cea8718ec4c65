"""Command-line interface for the text operators: ``python -m reelwright.llm COMMAND --input ... --output ...``."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelwright.llm import (
    decontamination,
    model_files,
    packing,
    personal_data,
    quality,
    quotations,
    simhash,
    toxicity,
)
from reelwright.llm.line_dedup import drop_shared_lines
from reelwright.llm.substring_dedup import remove_repeated_substrings
from reelwright.llm.token_files import write_token_files
from reelwright.llm.tokenizing import Vocabulary
from reelwright.session import start_session

_OPTIONS = {
    "--input": {
        "required": True,
        "help": "a Parquet table of documents, or of messages",
    },
    "--output": {"required": True, "help": "a new folder for the result"},
    "--labels": {
        "help": "a Parquet table of doc_id with quality or toxic as 0 or 1, to learn from"
    },
    "--model": {
        "help": "with --labels, a new folder to keep what is learned; without, such a folder to apply"
    },
    "--benchmark": {"required": True, "help": "a Parquet table of item_id and text"},
    "--tokenizer": {
        "help": "a tokenizer's JSON file (default: byte_bpe_50k.json in $TOKENIZER_DIR)"
    },
    "--end-id": {
        "required": True,
        "type": int,
        "help": "the token id that ends each document",
    },
    "--window": {
        "type": int,
        "default": 2048,
        "help": "the tokens in a sequence (default: %(default)s)",
    },
    "--threshold": {
        "type": float,
        "default": 0.5,
        "help": "the lowest score that is toxic (default: %(default)s)",
    },
    "--mask": {
        "default": "[redacted]",
        "help": "what takes the place of personal data (default: %(default)s)",
    },
    "--min-documents": {
        "type": int,
        "default": 2,
        "help": "the holders of a shared line (default: %(default)s)",
    },
    "--min-bytes": {
        "type": int,
        "default": 200,
        "help": "the shortest repeat that goes (default: %(default)s)",
    },
    "--shingle-words": {
        "type": int,
        "default": 3,
        "help": "the words in a shingle (default: %(default)s)",
    },
    "--max-distance": {
        "type": int,
        "default": 2,
        "help": "the bits that copies may differ in (default: %(default)s)",
    },
    "--window-words": {
        "type": int,
        "default": 10,
        "help": "the words in a leaked passage (default: %(default)s)",
    },
    "--slop": {
        "type": int,
        "default": 0,
        "help": "the other words that it may enclose (default: %(default)s)",
    },
}


def _filter_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Learn or read quality rules, print them and keep the documents that pass."""
    spark = docs.sparkSession
    if args.labels:
        rules = quality.learn_quality_rules(docs, spark.read.parquet(args.labels))
        if args.model:
            model_files.write_decision_list(spark, rules, args.model)
    else:
        rules = model_files.read_decision_list(spark, args.model)
    print(rules.sql("statistics"))
    return quality.drop_low_quality(docs, rules)


def _score_toxicity(docs: DataFrame, args: Namespace) -> DataFrame:
    """Train or read a toxicity model and score every document."""
    spark = docs.sparkSession
    if args.labels:
        model = toxicity.train_toxicity_model(docs, spark.read.parquet(args.labels))
        if args.model:
            model_files.write_classifier(spark, model, args.model)
    else:
        model = model_files.read_classifier(spark, args.model)
    return toxicity.score_toxicity(docs, model, threshold=args.threshold)


def _mask_personal_data(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace personal data and secrets by a mask."""
    return personal_data.mask_personal_data(
        personal_data.find_personal_data(docs), args.mask
    )


def _dedup_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep each shared line only in the first document that has it."""
    return drop_shared_lines(docs, min_documents=args.min_documents)


def _dedup_substrings(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove every long string that occurs more than once."""
    return remove_repeated_substrings(docs, min_bytes=args.min_bytes).drop("kept")


def _dedup_documents(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(
        docs, shingle_words=args.shingle_words, max_distance=args.max_distance
    )


def _decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop the documents that hold passages of a benchmark."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    return decontamination.drop_contaminated(
        docs, benchmark, window_words=args.window_words, slop=args.slop
    )


def _link_chats(messages: DataFrame, args: Namespace) -> DataFrame:
    """Turn messages that quote each other into chat texts."""
    return quotations.format_chats(quotations.link_quotations(messages))


def _pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenise the documents and pack them into padded sequences."""
    chunks = packing.assign_pieces(
        docs,
        Vocabulary.from_file(args.tokenizer, end_id=args.end_id),
        window=args.window,
    )
    return packing.assemble_sequences(chunks, window=args.window, pad_id=args.end_id)


def _write_tokens(docs: DataFrame, args: Namespace) -> None:
    """Tokenise the documents and write them as Simple-8b token files."""
    write_token_files(
        docs, args.output, Vocabulary.from_file(args.tokenizer, end_id=args.end_id)
    )


_COMMANDS = {
    "filter-quality": (_filter_quality, "--labels", "--model"),
    "score-toxicity": (_score_toxicity, "--labels", "--model", "--threshold"),
    "mask-personal-data": (_mask_personal_data, "--mask"),
    "dedup-lines": (_dedup_lines, "--min-documents"),
    "dedup-substrings": (_dedup_substrings, "--min-bytes"),
    "dedup-documents": (_dedup_documents, "--shingle-words", "--max-distance"),
    "decontaminate": (_decontaminate, "--benchmark", "--window-words", "--slop"),
    "link-chats": (_link_chats,),
    "pack": (_pack, "--tokenizer", "--end-id", "--window"),
    "write-tokens": (_write_tokens, "--tokenizer", "--end-id"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. An existing output folder is never overwritten."""
    parser = ArgumentParser(
        prog="reelwright.llm", description="Prepare text as training data on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in ("--input", "--output", *options):
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    if "model" in args and not (args.labels or args.model):
        parser.error("give --labels to learn from, or the --model of an earlier run")
    result = args.run(start_session(args.master).read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()
