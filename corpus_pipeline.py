"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage reads the output of the previous one. Outputs are materialized between stages, so
losing an executor only reruns tasks of the current stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm import mixing, packing
from docketry.llm.corpus import get_binary_labels, read_corpus
from docketry.llm.minhash import Banding
from docketry.llm.near_duplicates import remove_near_duplicates
from docketry.llm.quality import fit_quality
from docketry.llm.queries import SEQUENCE_TOKENS, sample_curriculum, get_packing_encoder
from docketry.llm.toxicity import fit_toxicity
from docketry.runtime import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose pooled quality score from the co-trained classifiers is at least 0.5."""
    labels = get_binary_labels(read_corpus(spark, sf_dir, "labels"), "quality")
    return docs.filter(fit_quality(docs, labels).scores(spark)["pooled"] >= 0.5)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below 0.5."""
    labels = get_binary_labels(read_corpus(spark, sf_dir, "labels"), "toxic")
    return docs.filter(fit_toxicity(docs, labels).score(spark) < 0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one per group."""
    return remove_near_duplicates(docs, Banding(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents and return them in training order. Some are repeated, others dropped."""
    return mixing.arrange_in_training_order(docs, sample_curriculum(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into token ID sequences, numbered in the storage order of ``docs``."""
    encoder = get_packing_encoder(spark)
    storage_position = F.struct(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    positioned_df = docs.select("doc_id", "text", storage_position.alias("place"))
    keep_columns = "doc_id", "place"
    split_docs = partial(
        packing.cut_documents, positioned_df, encoder, SEQUENCE_TOKENS, keep_columns
    )
    packed_df = packing.pack_pieces(
        split_docs(), SEQUENCE_TOKENS, order=["place", "start"], recut=split_docs
    )
    pad_bytes = encoder.end_id.to_bytes(encoder.dtype.itemsize, "little")
    return packing.assemble_sequences(packed_df, SEQUENCE_TOKENS, pad_bytes)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
