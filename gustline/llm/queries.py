"""Predefined reports that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.bpe import Tokenizer, read_ranks
from gustline.llm.chat import ChatTemplate, with_loss_texts
from gustline.llm.documents import document_id
from gustline.llm.exact_dedup import DigestIndex
from gustline.llm.minhash import MinHasher
from gustline.llm.mixing import Mixture, cyclic_weights
from gustline.llm.near_dedup import NearDuplicateDetector
from gustline.llm.pii import BootstrapConfig
from gustline.llm.pii_rules import BASE_RULES, CANDIDATE_RULE
from gustline.llm.quality import ACCEPT_THRESHOLD, QualityClassifier
from gustline.llm.token_counts import LengthHistogram
from gustline.llm.vector_search import VectorIndex
from gustline.workspace import make_unique_path

STANDARD_MIXTURE = Mixture(cyclic_weights([5, 2, 1]), max_epochs=3)

EXACT_DUPLICATES_SQL = """
WITH hashed AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS digest
    FROM documents
)
SELECT doc_id, max(doc_id) OVER alike AS keep_id, count(*) OVER alike AS group_size,
       row_number() OVER (alike ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, digest AS text_sha256
FROM hashed
WINDOW alike AS (PARTITION BY digest)
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `<name>.parquet` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation, with source weights cycling through 5, 2, 1 and at most 3 epochs."""
    return STANDARD_MIXTURE.allocate(read_corpus_table(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return tokenize_documents(read_corpus_table(spark, data_dir)).drop("token_ids")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is a multiple of 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = VectorIndex.build(embeddings, make_unique_path(spark, "vector-index"))
    return index.search(embeddings.filter("vec_id % 20 = 0"), k=20)


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with the quantile and truncated token total at each length."""
    return LengthHistogram.of_documents(
        read_corpus_table(spark, data_dir), Tokenizer(read_ranks())
    ).table


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using four-word shingles and an 80% similarity threshold."""
    return NearDuplicateDetector(MinHasher(shingle_words=4)).classify(
        read_corpus_table(spark, data_dir)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir)
    score = fit_quality_classifier(
        docs, read_corpus_table(spark, data_dir, "labels")
    ).score()
    scored = docs.select(
        document_id(), _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= ACCEPT_THRESHOLD).cast("int")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts by kind and a digest of the rule-based spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span.kind != CANDIDATE_RULE.kind)
    findings = BootstrapConfig().find(read_corpus_table(spark, data_dir))
    return findings.documents.select(
        "doc_id",
        *(count_spans(rule.kind) for rule in BASE_RULES),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(CANDIDATE_RULE.kind),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the table into a new index and return each document's exact-duplicate group and retained id."""
    results = create_digest_index(spark).admit(
        read_corpus_table(spark, data_dir), delivery="documents"
    )
    return results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def chat_audit(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations, parse them back, and report counts and digests of the turns and loss-mask text."""
    parsed = with_loss_texts(template.format(turns)).withColumns(
        {"turns": template.parse(F.col("text")), "loss": F.array_join("loss_texts", "")}
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
        "escaped_turns",
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return each row's `token_ids` and token count, with digests of the ids and decoded bytes."""
    tokenized = docs.select(
        document_id(), Tokenizer(read_ranks()).encode_and_decode("text").alias("coded")
    )
    token_ids = F.col("coded.token_ids")
    return tokenized.select(
        "doc_id",
        F.size(token_ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        token_ids,
    )


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Fit the classifier, holding out 20% of the labels for evaluation."""
    return QualityClassifier.fit(docs, labels.filter(~_is_held_out()))


def create_digest_index(spark: SparkSession) -> DigestIndex:
    """Create an empty digest index in the shared directory."""
    return DigestIndex(spark, make_unique_path(spark, "digest-index"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
