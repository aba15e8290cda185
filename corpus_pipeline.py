"""Build packed training sequences from a raw corpus: filter, deduplicate, decontaminate, mask and pack.

Each stage takes the session, the previous stage's output and the corpus directory, which also contains the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input schema. Every stage returns
an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthbook.llm.corpus import read_table
from hearthbook.llm.decontamination import drop_contaminated
from hearthbook.llm.near_dedup import drop_near_duplicates
from hearthbook.llm.packing import pack_documents
from hearthbook.llm.pii import mask_pii
from hearthbook.llm.quality import drop_low_quality, train_quality_model
from hearthbook.llm.queries import BYTE_TOKENIZER
from hearthbook.llm.tokenizer import Tokenizer
from hearthbook.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or the classifier, including null and empty texts.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags. No rows are dropped, and null texts remain null."""
    return mask_pii(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ids and position in a 1,024-token sequence.

    Null texts are treated as empty.
    """
    return pack_documents(docs, Tokenizer.from_file(BYTE_TOKENIZER), end_id=0)


STAGES = [
    ("quality", filter_by_quality),
    ("near_dedup", deduplicate_documents),
    ("decontamination", remove_contaminated_documents),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
