"""Apply one training-data operator to an input folder and write its full output to a new one."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm import (
    hnsw,
    packing,
    sharding,
    simhash,
    substrings,
    tokens,
    toxicity,
    warc,
)
from pagemill.llm.exact_search import exact_top_k
from pagemill.llm.licences import scan_licences
from pagemill.llm.pieces import SentencePieceCodec
from pagemill.scratch import frees_scratch
from pagemill.session import build_session
from pagemill.sources.files import list_files


def _table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder)


def _write_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(folder)


def _write_warc(pages: DataFrame, folder: str) -> None:
    fetched_at = F.col("fetched_at") if "fetched_at" in pages.columns else F.lit(None)
    warc.write_pages(pages, folder, F.coalesce(fetched_at, F.current_timestamp()))


def _drop_toxic(documents: DataFrame, labels: str | None) -> DataFrame:
    if labels is None:
        return toxicity.drop_toxic(documents)
    model = toxicity.fit_toxicity_model(
        documents, _table(documents.sparkSession, labels)
    )
    return toxicity.drop_toxic(documents, model)


def _pack_sequences(documents: DataFrame, vocabulary: str) -> DataFrame:
    pieces = packing.pack_pieces(tokens.tokenize_into_pieces(documents, vocabulary))
    return packing.assemble_sequences(pieces)


def _encode_documents(documents: DataFrame, vocabulary: str, seed: int) -> DataFrame:
    return SentencePieceCodec(documents.sparkSession, vocabulary).encode(
        documents, seed=seed
    )


def _decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    return SentencePieceCodec(encoded.sparkSession, vocabulary).decode(encoded)


def _shard_documents(documents: DataFrame, links: str, shards: int) -> DataFrame:
    return sharding.with_shards(
        documents, _table(documents.sparkSession, links), shards
    )


def _search_vectors(vectors: DataFrame, queries: str, k: int, exact: bool) -> DataFrame:
    queries_df = _table(vectors.sparkSession, queries)
    if exact:
        return exact_top_k(vectors, queries_df, k)
    return hnsw.search_index(hnsw.build_index(vectors), queries_df, k)


def _read_captures(files: DataFrame) -> DataFrame:
    return warc.assemble_captures(
        warc.fail_on_corrupt_records(warc.read_records(files))
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pagemill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, operator: Callable[..., DataFrame], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("input")
        subparser.add_argument("output")
        subparser.set_defaults(read=_table, operator=operator, write=_write_parquet)
        return subparser

    toxicity_parser = add_command("drop-toxic", _drop_toxic, "drop abusive documents")
    toxicity_parser.add_argument(
        "--labels", metavar="FOLDER", help="doc_id and toxic, to learn from"
    )

    near_dedup_parser = add_command(
        "drop-near-duplicates", simhash.drop_near_duplicates, "keep one of each group"
    )
    near_dedup_parser.add_argument(
        "--shingle-words", type=int, default=simhash.SHINGLE_WORDS
    )
    near_dedup_parser.add_argument(
        "--max-distance", type=int, default=simhash.MAX_HAMMING_DISTANCE
    )

    substring_dedup_parser = add_command(
        "cut-repeats", substrings.remove_repeats, "cut what an earlier document has too"
    )
    substring_dedup_parser.add_argument(
        "--window-words", type=int, default=substrings.WINDOW_WORDS
    )

    add_command(
        "scan-licences", scan_licences, "add the licences that each document declares"
    )

    pack_parser = add_command(
        "pack", _pack_sequences, "tokenize documents and fill sequences with them"
    )
    encode_parser = add_command(
        "encode",
        _encode_documents,
        "draw a SentencePiece segmentation of each document",
    )
    decode_parser = add_command(
        "decode", _decode_documents, "turn SentencePiece ids back into text"
    )
    for subparser in (pack_parser, encode_parser, decode_parser):
        subparser.add_argument("--vocabulary", required=True, metavar="FILE")
    encode_parser.add_argument(
        "--seed", type=int, default=0, help="another one for each epoch"
    )

    shard_parser = add_command(
        "shard", _shard_documents, "write documents into even shards, cutting few links"
    )
    shard_parser.set_defaults(write=sharding.write_shards)
    shard_parser.add_argument(
        "--links", required=True, metavar="FOLDER", help="src and dst"
    )
    shard_parser.add_argument("--shards", type=int, default=sharding.N_SHARDS)

    search_parser = add_command(
        "search",
        _search_vectors,
        "find the nearest rows of vec_id and vector for each query",
    )
    search_parser.add_argument(
        "--queries", required=True, metavar="FOLDER", help="vec_id and vector"
    )
    search_parser.add_argument("-k", type=int, default=10)
    search_parser.add_argument(
        "--exact", action="store_true", help="compare with every vector"
    )

    write_warc_parser = add_command(
        "write-warc", lambda pages: pages, "archive rows of page_id, url and html"
    )
    write_warc_parser.set_defaults(write=_write_warc)
    add_command(
        "read-warc", _read_captures, "read archives as a row per capture"
    ).set_defaults(read=list_files)
    return parser


@frees_scratch
def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command, passing its options to the operator as keyword arguments."""
    options = vars(_build_parser().parse_args(arguments))
    read, operator, write = map(options.pop, ("read", "operator", "write"))
    input_dir, output_dir = map(options.pop, ("input", "output"))
    write(operator(read(build_session(), input_dir), **options), output_dir)
