"""Jobs that run the operators on a directory of Parquet tables with production parameters.

The input tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, toxic), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html). Jobs report texts and tokens as digests;
call the operators directly for the full output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm import (
    exact_search,
    hnsw,
    packing,
    simhash,
    substrings,
    toxicity,
    warc,
)
from pagemill.llm.licences import scan_licences
from pagemill.llm.pieces import SentencePieceCodec
from pagemill.llm.sharding import shard_documents
from pagemill.llm.tokens import tokenize_into_pieces, resolve_vocabulary_path
from pagemill.llm.vectors import select_finite_vectors
from pagemill.scratch import frees_scratch, new_scratch_path

BPE_VOCABULARY_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
# Hold out 20% of the labels from training for model evaluation.
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of the Parquet file or directory ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")


def _read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_finite_vectors(
        read_corpus(spark, data_dir, "embeddings"), "embedding"
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels, excluding the held-out set."""
    return read_corpus(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 size-balanced shards, keeping identical texts in the same shard.

    A document's size is its UTF-8 byte length plus 8 bytes for its id. Null text counts as empty.
    """
    texts_df = _read_texts(spark, data_dir).fillna({"text": ""})
    metadata_df = texts_df.selectExpr(
        "doc_id",
        "octet_length(text) + 8L AS size",
        "crc32(text) AS text_crc32",
        "unhex(md5(text)) AS `group`",
    )
    return shard_documents(metadata_df).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


@frees_scratch
def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and pack their pieces into sequences of at most 1,024 tokens."""
    vocabulary_path = resolve_vocabulary_path(BPE_VOCABULARY_FILE, tokenizer_dir)
    pieces_df = tokenize_into_pieces(_read_texts(spark, data_dir), vocabulary_path)
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model without the held-out labels and score every document."""
    texts_df = _read_texts(spark, data_dir)
    model = toxicity.fit_toxicity_model(texts_df, training_labels(spark, data_dir))
    return toxicity.score_toxicity(texts_df, model, keep_text=False).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {toxicity.TOXICITY_THRESHOLD}) AS predicted",
        "terms",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the approximate top 20 neighbours for ids divisible by 20."""
    vectors_df = _read_vectors(spark, data_dir)
    return hnsw.search_index(
        hnsw.build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"), k=20
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and remaining text's hash."""
    normalised_text_sql = (
        r"trim(regexp_replace(coalesce(text, ''), '[ \\t-\\r]{2,}|[\\t-\\r]', ' '))"
    )
    return substrings.remove_repeats(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({normalised_text_sql}, 256) AS kept_sha256",
    )


@frees_scratch
def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to ``output``, then read them back and summarise each page."""
    pages_df = read_corpus(spark, data_dir, "pages")
    output_dir = output or new_scratch_path(spark, "warc")
    records_df = warc.read_records(
        warc.write_pages(pages_df, output_dir, F.current_timestamp())
    )
    metadata_payload = F.when(
        F.col("record_type") == "metadata", F.col("payload").cast("string")
    )
    record_summaries_df = warc.fail_on_corrupt_records(records_df).select(
        *(
            "path",
            "record_no",
            "record_id",
            "concurrent_to",
            "refers_to",
            "record_type",
        ),
        F.get(warc.extract_header_values(metadata_payload, "page-id"), 0)
        .cast("bigint")
        .alias("page_id"),
        F.expr("bigint(octet_length(payload)) AS payload_bytes"),
        F.expr("sha2(payload, 256) AS payload_digest"),
    )
    captures_df = warc.assemble_captures(record_summaries_df).selectExpr(
        "capture_id", "response", "get(metadata, 0).page_id AS page_id"
    )
    return warc.resolve_revisits(captures_df).selectExpr(
        "page_id",
        "coalesce(original.response, response).payload_bytes AS payload_bytes",
        "coalesce(original.response, response).payload_digest AS payload_digest",
        "response.record_type",
        "original.page_id AS refers_to",
    )


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings at scale 256 and find the exact top 5 matches for ids divisible by 50."""
    vectors_df = exact_search.quantize(_read_vectors(spark, data_dir), scale=256)
    return exact_search.exact_top_k(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), k=5
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and report whether it round-trips."""
    codec = SentencePieceCodec(
        spark, resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    return codec.encode(_read_texts(spark, data_dir), verify=True).selectExpr(
        "doc_id", "ids", "coalesce(array_size(ids), 0) AS n_pieces", "is_lossless"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the SimHash of 3-word shingles, linking at Hamming distance <= 2."""
    return simhash.near_duplicate_groups(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def declared_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences that each document declares and their most restrictive category."""
    return scan_licences(_read_texts(spark, data_dir)).drop("text")
