"""Jobs that run each operator over a source directory with its production settings.

Where the output would be as large as the corpus, the job returns digests that can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from tillbook.llm.bpe import Vocabulary, decode, encode
from tillbook.llm.chat import render_speaker_perspectives, with_token_masks
from tillbook.llm.corpus import read_table, normalise_whitespace
from tillbook.llm.line_templates import drop_template_lines
from tillbook.llm.packing import decompose, bucket_by_length
from tillbook.llm.pii.rewriting import replace_personal_data
from tillbook.llm.quality import fit_quality, score_quality
from tillbook.llm.simhash import find_near_duplicate_groups
from tillbook.llm.substrings import remove_repeated_passages
from tillbook.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score

END_OF_DOCUMENT = 1
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.tillbook.surrogates.secret"


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def is_held_out() -> Column:
    """Flag a deterministic 20% holdout of the documents, whose labels are reserved for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _read_training_labels(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "labels").filter(~is_held_out())


def train_toxicity_model(
    spark: SparkSession, docs_df: DataFrame, source: str
) -> ToxicityModel:
    return fit_toxicity(docs_df, _read_training_labels(spark, source))


def token_round_trip(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    vocabulary = Vocabulary.load(tokenizer)
    return (
        _read_texts(spark, source)
        .withColumn("ids", encode("text", vocabulary))
        .select(
            "doc_id",
            size("ids").cast("bigint").alias("n_tokens"),
            sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
                "ids_sha256"
            ),
            sha2(decode("ids", vocabulary), 256).alias("decoded_sha256"),
        )
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Fit a quality model on the training labels and return each document's statistics, score and prediction."""
    docs_df = _read_texts(spark, source)
    return score_quality(
        docs_df, fit_quality(docs_df, _read_training_labels(spark, source))
    ).drop("text")


def chat_perspectives(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Render every conversation from each participant's perspective, with token ids and a loss mask."""
    return with_token_masks(
        render_speaker_perspectives(read_table(spark, source, "conversations")),
        Vocabulary.load(tokenizer),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Fit a toxicity model on the training labels and score every document, including the holdout set."""
    docs_df = _read_texts(spark, source)
    score = toxicity_score("text", train_toxicity_model(spark, docs_df, source))
    scored_df = docs_df.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum `doc_id` of its near-duplicate group."""
    groups_df = find_near_duplicate_groups(_read_texts(spark, source))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Split documents into chunks of up to 2048 tokens and return each chunk's sequence assignment and checksum."""
    chunks_df = decompose(
        _read_texts(spark, source), Vocabulary.load(tokenizer), END_OF_DOCUMENT
    )
    return bucket_by_length(
        chunks_df.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicated passages of 35 or more words, returning the removed spans and a digest of the remaining text."""
    retained_sha256 = sha2(normalise_whitespace("text"), 256).alias("kept_sha256")
    deduplicated_df = remove_repeated_passages(_read_texts(spark, source))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", retained_sha256, "removed_spans"
    )


def texts_without_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines matching a recurring template from each document, and report the dropped line numbers."""
    return drop_template_lines(_read_texts(spark, source)).withColumn(
        "n_dropped", size("dropped_lines")
    )


def texts_with_surrogates(spark: SparkSession, source: str) -> DataFrame:
    """Replace PII in each document with surrogates, using the secret configured under `SURROGATE_KEY_SETTING`."""
    pseudonymised_df = replace_personal_data(
        _read_texts(spark, source), spark.conf.get(SURROGATE_KEY_SETTING, None)
    )
    return pseudonymised_df.withColumn("n_replaced", size("replacements"))
