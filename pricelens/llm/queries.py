"""Queries that run the corpus operators on a data directory's standard tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.clustering import KMeansSettings, cluster_vectors
from pricelens.llm.jaccard_join import JaccardSettings, jaccard_components
from pricelens.llm.language import fit_language_tagger
from pricelens.llm.mixing import MixSettings, plan_mix
from pricelens.llm.near_duplicates import near_duplicate_partners
from pricelens.llm.packing import pack_documents
from pricelens.llm.quality import QualityModel, fit_quality
from pricelens.llm.quality_rules import QualityRules, apply_quality_rules
from pricelens.llm.resampling import ResamplingSettings, resample
from pricelens.llm.search import quantise_vector, top_inner_products
from pricelens.llm.substrings import remove_duplicate_spans
from pricelens.llm.tokens import Vocabulary
from pricelens.llm.toxicity import fit_toxicity
from pricelens.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlPolicy,
    classify_urls,
    extract_main_text,
)

MIN_QUALITY, MIN_TOXICITY = 0.5, 0.3
RECIPE = MixSettings(weights=(5, 2, 1), budget=1.5, max_copies=2)
RULES = QualityRules()
OVERLAP = JaccardSettings(shingle_words=4, threshold=0.85)
RESAMPLING = ResamplingSettings(
    longest_run=1, buckets=10_000, min_words=20, share=0.1, seed=2024
)
LLOYD = KMeansSettings(width=64, clusters=8, rounds=10, seed=3)
URL_POLICY = UrlPolicy(
    rules=(
        UrlRule(ALLOW, "com", "/"),
        UrlRule(BLOCK, "example.com", "/en/"),
        UrlRule(ALLOW, "www.example.com", "/en/"),
        UrlRule(BLOCK, "net", "/es/"),
        UrlRule(BLOCK, "net", "/fr/"),
    )
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet``, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    """Return a boolean column marking documents in the fold that is held out from training."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier on ``docs``, using the positive labels outside the held-out third."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_quality(docs, labels.filter((F.col("quality") == 1) & ~held_out(3, 1)))


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with a checksum of its ``ids``."""
    pieces = pack_documents(
        docs,
        Vocabulary.load("word_bpe_49k.json", end_id=1, word_by_word=True),
        capacity=2048,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packed_pieces(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and monolingual spans, holding out a fifth from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = held_out(5, 0)
    tagger = fit_language_tagger(docs.filter(~is_held_out))
    return tagger.identify(docs).select(
        "doc_id", is_held_out, "lang_pred", "score", "lang_spans"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner-product neighbours of every 50th embedding, quantised to steps of 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise_vector("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = held_out(4, 2)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id", is_held_out, "score", _prediction_column(MIN_TOXICITY)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out a third from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = train_quality_model(spark, docs, data_dir).score(docs)
    return scored_df.select(
        "doc_id", held_out(3, 1), "score", _prediction_column(MIN_QUALITY)
    )


def _prediction_column(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the URL policy to each page. Host reputation is based on the quality predictions for the host's pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = train_quality_model(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    scored_df = model.score(
        pages.filter(F.col("html").isNotNull()).select(
            "url", extract_main_text(F.col("html")).alias("text")
        )
    )
    outcomes = scored_df.select("url", (F.col("score") < MIN_QUALITY).alias("bad"))
    classified_df = classify_urls(pages.select("page_id", "url"), outcomes, URL_POLICY)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_bound"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), RECIPE)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, repetition metrics, perplexity and ``kept`` flag."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents"), RULES)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, a matching document, and whether deduplication keeps it."""
    clusters = near_duplicate_partners(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans seen in earlier documents, returning the removed word count and a hash of the remaining words."""
    deduped_df = remove_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents"), width=13
    )
    # The pattern skips single spaces to avoid a replacement at nearly every word.
    normalised_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four-word shingle count and connected component at a Jaccard threshold of 0.85."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), OVERLAP
    ).drop("representative")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if it is in the 10% sample."""
    docs, target = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return resample(docs, target, RESAMPLING).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=8) on embeddings quantised to 1/1024, returning assignments, inertias and centroid hashes."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise_vector("embedding", 1024).alias("vector")
    )
    assignments, clusters = cluster_vectors(vectors, LLOYD)
    total_inertia = clusters.selectExpr(
        "if(count(inertia) = count(*), try_sum(inertia), NULL)"
    ).scalar()
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    inertia_cols = F.col("inertia").alias("cluster_inertia"), total_inertia.alias(
        "inertia"
    )
    stats_df = clusters.select(
        "cluster", *inertia_cols, digest.alias("centroid_sha256")
    )
    return assignments.join(F.broadcast(stats_df), "cluster").select(
        *assignments.columns, *stats_df.columns[1:]
    )
