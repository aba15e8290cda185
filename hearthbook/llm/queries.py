"""Queries that run each corpus operator on a corpus folder, replacing large outputs with checksums."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm.corpus import in_fold, read_table
from hearthbook.llm.decontamination import find_contamination
from hearthbook.llm.language import identify_language, train_language_models
from hearthbook.llm.minhash import MinHash
from hearthbook.llm.near_dedup import find_near_duplicates
from hearthbook.llm.packing import pack_documents
from hearthbook.llm.pii import RECOGNIZERS, find_pii
from hearthbook.llm.quality import score_quality, train_quality_model
from hearthbook.llm.sentence_dedup import remove_repeated_spans
from hearthbook.llm.token_files import read_token_files, write_token_files
from hearthbook.llm.tokenizer import Tokenizer
from hearthbook.llm.toxicity import train_toxicity_model, score_toxicity
from hearthbook.sources.scratch import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(
        read_table(spark, folder, "documents"),
        Tokenizer.from_file(BYTE_TOKENIZER),
        end_id=0,
    )
    doc_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return chunks.select(*doc_cols, "sequence_id", "offset", "sequence_cost")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and return each text with its removal counts."""
    return remove_repeated_spans(_read_texts(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels for evaluation."""
    docs = _read_texts(spark, folder)
    held_out = in_fold(5, 0)
    scored = score_toxicity(
        docs,
        train_toxicity_model(
            docs, read_table(spark, folder, "labels").filter(~held_out)
        ),
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "n_clauses",
        "worst_clause",
    )


def token_file_index(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum."""
    output_folder = output_folder or scratch_folder(spark, "token-files")
    write_token_files(
        _read_texts(spark, folder),
        Tokenizer.from_file(WORD_TOKENIZER),
        end_id=2,
        folder=output_folder,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, output_folder).select(
        "doc_id", "start", "n_tokens", checksum
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one quarter of the documents for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_language(docs, train_language_models(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and the classifier."""
    docs = _read_texts(spark, folder)
    scored = score_quality(
        docs, train_quality_model(docs, read_table(spark, folder, "labels"))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality_probability"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group using MinHash on four-word shingles."""
    return find_near_duplicates(_read_texts(spark, folder), MinHash(shingle_words=4))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark items, with a digest of the matched item ids."""
    contamination = find_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    n_items = F.array_size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the context-independent entity types."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    certain_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
    ]
    return find_pii(_read_texts(spark, folder)).select(
        "doc_id",
        *[
            F.array_size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ],
        F.sha2(serialize_spans(filter_by_kind(*certain_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("pii")).alias("spans"),
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
