"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the labels and
the benchmark. All but the last preserve the input columns and handle null, empty, long and duplicate texts as
documented by their operators. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lotbook.llm import packing
from lotbook.llm.decontamination import drop_contaminated
from lotbook.llm.near_duplicates import drop_near_duplicates
from lotbook.llm.quality import fit_on_labels, drop_low_quality
from lotbook.llm.secret_scan import mask_secrets
from lotbook.llm.tables import read_benchmark, read_documents, read_labels
from lotbook.llm.tokens import resolve_tokenizer_path
from lotbook.session import staged


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive, null and empty texts, and those rejected by a quality model fitted on the labels."""
    return drop_low_quality(docs, fit_on_labels(docs, read_labels(spark, sf_dir)))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of near-duplicates.

    Documents are linked at 80% similarity of five-word shingles. Rows with a null ID are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Rows with null text are kept.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping rows. If n_chars is present, recompute it (null for null text)."""
    masked_df = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return one row per document segment, with its token IDs.

    Null text is encoded as the end-of-text token alone.
    """
    return packing.list_pieces(
        packing.pack_sequences(docs, resolve_tokenizer_path(packing.TOKENIZER))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
