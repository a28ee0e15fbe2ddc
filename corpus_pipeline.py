"""Five-stage pipeline from raw documents to training token ids. Each stage consumes the previous stage's full output.

A stage takes the Spark session, the current documents and the input table directory. All but the last preserve the
input columns. See each operator's docstring for how it handles nulls, empty texts and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlytally.llm.columns import PassthroughColumns
from earlytally.llm.decontamination import drop_contaminated
from earlytally.llm.jaccard_join import drop_near_duplicates
from earlytally.llm.line_dedup import drop_repeated_lines
from earlytally.llm.queries import table, training_labels
from earlytally.llm.sentence_pieces import sample_segmentations
from earlytally.llm.steps import CheckpointStore
from earlytally.llm.toxicity import drop_toxic, train_toxicity


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that a classifier trained on `labels` flags as toxic after deobfuscation."""
    return drop_toxic(docs, train_toxicity(docs, training_labels(spark, sf_dir)))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and update `n_chars`. Drop documents that lose every line."""
    passthrough = PassthroughColumns(docs, "doc_id", "text", "n_chars")
    deduped = drop_repeated_lines(passthrough.rows).filter(
        "n_lines = 0 OR n_lines_removed < n_lines"
    )
    return passthrough.restore(
        deduped.withColumn(
            "n_chars", F.expr("if(n_lines_removed > 0, length(text), n_chars)")
        )
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the `benchmark` table."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its sampled segmentations, validated by round-trip decoding."""
    return sample_segmentations(docs).drop("text")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("decontamination", decontaminate),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result as Parquet in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with CheckpointStore(spark, "corpus-pipeline") as checkpoints:
        for _, stage in filter_stages:
            docs = checkpoints.store(stage(spark, docs, sf_dir))
        return checkpoints.keep(final_stage(spark, docs, sf_dir))
