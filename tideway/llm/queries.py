"""Queries that run each corpus operator on a data directory with its production settings.

The directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages`` and
``conversations`` as ``<name>.parquet``. Results are compact reports, with digests instead of full text.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm import (
    bpe,
    chat,
    collocations,
    decontamination,
    embeddings,
    filter_audit,
    licenses,
    line_dedup,
    quality,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from tideway.llm.additive import AdditiveModel
from tideway.llm.columns import null_to_empty
from tideway.llm.labelled import is_held_out
from tideway.llm.vocabulary import Vocabulary, read_vocabulary
from tideway.sources.files import escape_glob
from tideway.sources.output import Output
from tideway.sources.tables import get_table_path

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.parquet(escape_glob(get_table_path(data_dir, table_name)))


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding held-out documents."""
    return read(spark, data_dir, "labels").filter(~is_held_out())


def quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Fit the quality model on the labelled training documents in ``data_dir``."""
    return quality.fit_quality(
        read(spark, data_dir, "documents"), load_training_labels(spark, data_dir)
    )


def load_vocabulary(tokenizer: str | None = None) -> Vocabulary:
    """Load the vocabulary from the ``tokenizer`` file, defaulting to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    if tokenizer is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return read_vocabulary(
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def load_codec(tokenizer: str | None = None) -> bpe.BytePairCodec:
    """Build a BPE codec from the vocabulary returned by :func:`load_vocabulary`."""
    return bpe.BytePairCodec(*load_vocabulary(tokenizer))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    documents = read(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(documents, load_training_labels(spark, data_dir))
    return _to_predictions(
        toxicity.score_toxicity(documents, model), TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    scored = quality.score_quality(
        read(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return _to_predictions(scored, QUALITY_THRESHOLD)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation for training, with its loss mask spans."""
    return chat.format_chats(
        chat.turns_to_events(read(spark, data_dir, "conversations"))
    )


def chat_digests(
    spark: SparkSession, data_dir: str, extra_turns: str | None = None
) -> DataFrame:
    """Return digests of each conversation's turns and masked text, parsed back from its rendered form.

    ``extra_turns`` is the path to a Parquet table of additional turns, such as adversarial inputs that
    must round-trip through the chat template.
    """
    events = chat.turns_to_events(read(spark, data_dir, "conversations"))
    if extra_turns:
        events = events.union(
            chat.turns_to_events(spark.read.parquet(escape_glob(extra_turns)))
        )
    return chat.compute_chat_digests(chat.format_chats(events))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        read(spark, data_dir, "documents"), load_codec(tokenizer)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group, and whether it is retained."""
    return embeddings.group_similar_vectors(read(spark, data_dir, "embeddings"))


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of common lines dropped, and a digest of the remaining text."""
    cleaned = line_dedup.drop_common_lines(read(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to ``archives`` under ``output``, then read back the record metadata."""
    archive_dir = Output(spark, output).without("archives").path("archives")
    warc.write_archives(read(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "damage",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate group."""
    groups = simhash.group_near_duplicates(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, restriction, and match positions for the most common licenses."""
    scanned = licenses.scan_licenses(read(spark, data_dir, "documents"))
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*licenses.BASE_NOTICES)
    )
    return scanned.withColumn("base", base_findings).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(
            F.array_sort(F.array_distinct(F.flatten("base.labels"))), ","
        ).alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "restriction",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (document, benchmark item) pairs where the document contains the item, verbatim or edited."""
    return decontamination.find_leaks(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language."""
    return collocations.find_collocations(read(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five standard filters remove from each source at every step of all 120 filter orderings."""
    label_conditions = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    failures = filter_audit.evaluate_standard_filters(
        read(spark, data_dir, "documents")
    )
    labelled = filter_audit.with_labels(
        failures, read(spark, data_dir, "labels"), label_conditions
    )
    return filter_audit.audit_filters(filter_audit.build_posting_lists(labelled))


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 1024
) -> DataFrame:
    """Return each document's byte and token counts, and whether the token count exceeds ``limit``."""
    counter = token_counts.TokenCounter(load_vocabulary(tokenizer))
    counts = token_counts.count_tokens(read(spark, data_dir, "documents"), counter)
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
