"""Queries that run each operator with its default settings on a full table from a directory of Parquet tables.

Each query returns a report with one row per document, page, conversation or neighbor. Long texts are replaced with
counts and digests so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earlytally.llm.decontamination import find_contamination
from earlytally.llm.html_extraction import extract_main_text, train_extractor
from earlytally.llm.jaccard_join import similar_documents
from earlytally.llm.line_dedup import drop_repeated_lines
from earlytally.llm.page_layouts import generate_synthetic_pages
from earlytally.llm.pii import find_pii, train_pii
from earlytally.llm.pii_examples import generate_synthetic_examples
from earlytally.llm.sentence_pieces import sample_segmentations
from earlytally.llm.substring_dedup import drop_repeated_passages
from earlytally.llm.top_k import quantize, top_inner_products
from earlytally.llm.toxicity import score_toxicity, train_toxicity

_HOLDOUT_CONDITION = "coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, false)"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training split of the labels. A fifth of the documents, chosen by id, is held out for evaluation."""
    return table(spark, sf_dir, "labels").filter(f"NOT {_HOLDOUT_CONDITION}")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's `certain` PII spans, plus a list of all its spans."""

    def format_spans(column: str) -> Column:
        return F.array_join(
            F.transform(
                column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    detections = find_pii(docs, train_pii(generate_synthetic_examples(docs)))
    kinds = ("email", "ip", "card", "phone")
    return detections.withColumn(
        "base", F.filter("spans", lambda span: span.certain)
    ).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in kinds
        ),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return drop_repeated_lines(
        table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train_toxicity(docs, training_labels(spark, sf_dir)))
    return scored.selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def top_k_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five neighbors by quantized inner product for each embedding whose id is divisible by 50."""
    vectors = table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors)


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count, near-duplicate component id and link count."""
    components = similar_documents(table(spark, sf_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages duplicated from earlier ones, and hash the remaining words."""
    deduplicated = drop_repeated_passages(
        table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    words = F.array_remove(
        F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]"), ""
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"),
    )


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(
        pages, train_extractor(generate_synthetic_pages(pages))
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def sentence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample distinct segmentations of each document and report whether they all decode to the original text."""
    return sample_segmentations(
        table(spark, sf_dir, "documents").select("doc_id", "text")
    ).drop("text")


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, a count and digest of the matched items, and a contamination flag."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, table(spark, sf_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
