"""End-to-end queries that run each operator on a corpus directory with production settings."""

from datetime import UTC, datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm import mixing, packing, vector_search
from docketry.llm.corpus import get_binary_labels, in_fold, read_corpus
from docketry.llm.encoding import Encoder, get_tokenizer_path
from docketry.llm.language_model import EncodedCorpus
from docketry.llm.minhash import Banding
from docketry.llm.near_duplicates import find_near_duplicate_groups
from docketry.llm.quality import fit_quality
from docketry.llm.records import TokenRecords
from docketry.llm.toxicity import fit_toxicity
from docketry.llm.unigrams import compute_unigram_scores
from docketry.llm.warc import WarcArchive
from docketry.runtime import create_scratch_folder

SEQUENCE_TOKENS = 2048

# Source weights at the start, middle and end of training, averaging 5, 2 and 1. High-weight
# sources dominate early, and low-weight sources gain share towards the end.
CURRICULUM = ((7, 5, 3), (2, 2, 2), (0.5, 1, 1.5))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out one of five folds."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    labels = get_binary_labels(
        read_corpus(spark, data_dir, "labels").filter(~held_out), "quality"
    )
    scores = fit_quality(docs, labels).scores(spark)
    return docs.select(
        "doc_id", held_out.alias("held_out"), scores.alias("by")
    ).selectExpr(
        "doc_id",
        "held_out",
        "by.pooled AS score",
        "int(by.pooled >= 0.5) AS predicted",
        "by.content AS content_score",
        "by.metadata AS metadata_score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out one of five folds."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    labels = get_binary_labels(
        read_corpus(spark, data_dir, "labels").filter(~held_out), "toxic"
    )
    score = fit_toxicity(docs, labels).score(spark)
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.selectExpr("*", "int(score >= 0.5) AS predicted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    docs = read_corpus(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, Banding(shingle_words=3, percent=85))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and attention models.

    One of seven folds is held out from training.
    """
    docs = read_corpus(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    encoder = Encoder(spark, get_tokenizer_path("word_bpe_49k.json"), end_id=49_407)
    corpus = EncodedCorpus(docs, encoder, held_out)
    scores = compute_unigram_scores(docs, held_out).join(
        corpus.score(corpus.fit()), "doc_id"
    )
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        *count_cols,
        "base_score",
        "score",
        "n_subwords",
    )


def sample_curriculum(docs: DataFrame) -> DataFrame:
    """Sample a corpus-sized training mix, using each document at most 3 times."""
    sizes = mixing.compute_document_sizes(docs)
    schedules = mixing.assign_schedules(sizes, CURRICULUM)
    return mixing.sample_documents(
        sizes, mixing.compute_source_targets(sizes, schedules, budget=1.0, max_epochs=3)
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its positions in the training order."""
    samples = sample_curriculum(read_corpus(spark, data_dir, "documents"))
    plan = samples.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )
    return plan.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 5 inner-product matches of every 50th ``vec_id``."""
    vectors = vector_search.quantize(
        read_corpus(spark, data_dir, "embeddings"), scale=256
    )
    return vector_search.search_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through binary records and return their token spans and checksums."""
    records = TokenRecords(spark, create_scratch_folder(spark, "token-records"))
    encoder = Encoder(spark, get_tokenizer_path("word_bpe_49k.json"), end_id=2)
    records.write(read_corpus(spark, data_dir, "documents"), encoder)
    return records.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads and read back the record metadata."""
    archive = WarcArchive(spark, create_scratch_folder(spark, "archive"))
    archive.write(
        read_corpus(spark, data_dir, "pages"), datetime.now(UTC), min_revisit_bytes=0
    )
    return archive.read().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def get_packing_encoder(spark: SparkSession) -> Encoder:
    """Return the byte-level BPE encoder used for training sequences."""
    return Encoder(spark, get_tokenizer_path("byte_bpe_50k.json"), end_id=1)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and checksum."""
    docs = read_corpus(spark, data_dir, "documents")
    encoder = get_packing_encoder(spark)

    def split_docs(heads: np.ndarray | None = None) -> DataFrame:
        pieces = packing.cut_documents(
            docs, encoder, SEQUENCE_TOKENS, id_type="<u4", heads=heads
        )
        checksum = F.crc32("ids").alias("ids_crc32")
        return pieces.select("doc_id", "start", "length", checksum, "doc_tokens")

    return packing.pack_pieces(
        split_docs(), SEQUENCE_TOKENS, order=["doc_id", "start"], recut=split_docs
    )
