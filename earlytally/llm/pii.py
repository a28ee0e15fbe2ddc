"""PII detection and redaction using gradient-boosted trees over candidate spans.

The trees are trained with MLlib and compiled to a single SQL expression. Candidate generation, scoring, selection and
redaction therefore all run per row, using built-in functions and no shuffle.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earlytally.llm.columns import PassthroughColumns
from earlytally.llm.expressions import let, prefix_scan
from earlytally.llm.pii_candidates import KINDS, find_candidate_spans
from earlytally.llm.steps import CheckpointStore

_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class PiiModel:
    """Span classifier: a `log_odds` SQL expression over `span.features` and the minimum score to redact per kind."""

    log_odds: str
    thresholds: dict[str, float]

    def scored(self, column: str) -> Column:
        """Score an array column from `find_candidate_spans`, replacing each span's features with a 0-1 `score`."""
        score = f"if(span.certain, 1D, 1 / (1 + exp(-({self.log_odds}))))"
        fields = ", ".join(
            f"span.{name} AS {name}" for name in ("start", "end", "kind", "certain")
        )
        return F.expr(
            f"transform({column}, span -> struct({fields}, {score} AS score))"
        )


def train_pii(
    examples: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.98,
    num_trees: int = 12,
    max_depth: int = 5,
) -> PiiModel:
    """Train the classifier on at most `max_examples` rows of `text` and ground-truth `spans` `(start, end, kind)`.

    A quarter of the rows is held out to calibrate each kind's threshold: the lowest score of at least 0.5 that achieves
    `min_precision`. A kind that never achieves it gets no threshold, so only its `certain` spans are detected.
    """
    sample = (
        examples.select("text", "spans").orderBy(F.xxhash64("text")).limit(max_examples)
    )
    spans = sample.select(
        "text", "spans", F.explode(find_candidate_spans(F.col("text"))).alias("span")
    ).filter("NOT span.certain")
    match_condition = " AND ".join(
        f"truth.{name} = span.{name}" for name in ("start", "end", "kind")
    )
    label = F.expr(f"if(exists(spans, truth -> {match_condition}), 1D, 0D) AS label")
    is_holdout = F.pmod(F.hash("text"), _CALIBRATION_FOLDS) == 0
    spans = spans.select("span", label, is_holdout.alias("held_back"))

    with CheckpointStore(examples.sparkSession, "pii") as checkpoints:
        spans = checkpoints.store(spans)
        features = array_to_vector(F.col("span.features")).alias("features")
        train_df = spans.filter("NOT held_back").select("label", features)
        if train_df.isEmpty():
            return PiiModel("0D", {})
        classifier = GBTClassifier(
            maxIter=num_trees,
            maxDepth=max_depth,
            stepSize=0.5,
            minInstancesPerNode=3,
            seed=0,
            checkpointInterval=-1,
        )
        model = PiiModel(_model_to_sql(classifier.fit(train_df)), {})

        scores = spans.filter("held_back").select(
            "label", F.inline(model.scored("array(span)"))
        )
        metrics = scores.groupBy("kind", "score").agg(
            F.sum("label").alias("correct"), F.count("*").alias("found")
        )
        score_window = Window.partitionBy("kind").orderBy(F.desc("score"))
        metrics = metrics.withColumn(
            "reached",
            F.sum("correct").over(score_window) / F.sum("found").over(score_window),
        )
        valid_thresholds = metrics.filter(
            f"reached >= {min_precision} AND score >= 0.5 AND correct > 0"
        )
        return PiiModel(
            model.log_odds,
            dict(valid_thresholds.groupBy("kind").min("score").collect()),
        )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add the PII `spans` found in each full `text`, and a `redacted` text with those spans replaced by `[KIND]`.

    Each span has `start` and `end` offsets in code points, a `kind` and a `score`. It is `certain` if it matched a
    strict pattern and passed validation: an email address, an IPv4 address, a Luhn-valid card number, or an
    international phone number. All `certain` spans are kept, even if they overlap. Any other span is dropped if it
    overlaps one that is `certain`, scores higher, or ties and sorts first. Spans are sorted by start, then by kind in
    `KINDS` order.

    A null text has no spans and stays null. Rows are processed independently. Other columns pass through unless their
    name collides with an output column.
    """

    def get_threshold(span: Column) -> Column:
        cases = (
            F.when(span.kind == kind, score) for kind, score in model.thresholds.items()
        )
        return F.coalesce(*cases, F.lit(math.inf))

    passthrough = PassthroughColumns(docs, "text")
    df = passthrough.rows.withColumn("proposed", find_candidate_spans(F.col("text")))
    accepted = F.filter(
        model.scored("proposed"),
        lambda span: span.certain | (span.score >= get_threshold(span)),
    )
    df = df.withColumn(
        "spans",
        F.flatten(
            F.transform(
                _group_overlapping_spans(_sort_spans(accepted)), _resolve_overlaps
            )
        ),
    )
    return passthrough.restore(
        df,
        {
            "spans": F.col("spans"),
            "redacted": _redact_spans(F.col("text"), F.col("spans")),
        },
    )


def _model_to_sql(model: GBTClassificationModel) -> str:
    """Compile the model to SQL for its log odds, which under MLlib's loss are twice the weighted sum of the trees."""
    terms = []
    for tree, weight in zip(model.trees, model.treeWeights):
        lines = iter(tree.toDebugString.splitlines()[1:])

        def parse_subtree() -> str:
            line = next(lines).strip()
            if line.startswith("Predict:"):
                return f"{line.split()[1]}D"
            feature, threshold = re.fullmatch(
                r"If \(feature (\d+) <= (\S+)\)", line
            ).groups()
            left_sql = parse_subtree()
            next(lines)
            return f"if(span.features[{feature}] <= {math.floor(float(threshold))}, {left_sql}, {parse_subtree()})"

        terms.append(f"{2 * weight}D * {parse_subtree()}")
    return " + ".join(terms)


def _sort_spans(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        return F.struct(
            span.start,
            F.array_position(F.lit(list(KINDS)), span.kind),
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, add_sort_key))["span"]


def _group_overlapping_spans(sorted_spans: Column) -> Column:
    """Split sorted spans into groups so that spans in different groups never overlap."""

    def build_groups(spans: Column) -> Column:
        def find_group_starts(running_max_end: Column) -> Column:
            def index_if_group_start(span: Column, i: Column) -> Column:
                return F.when(
                    span.start >= F.coalesce(F.get(running_max_end, i - 1), F.lit(0)), i
                )

            return F.array_compact(F.transform(spans, index_if_group_start))

        def split_groups(group_starts: Column) -> Column:
            def slice_group(start: Column, i: Column) -> Column:
                return F.slice(
                    spans,
                    start + 1,
                    F.coalesce(F.get(group_starts, i + 1), F.size(spans)) - start,
                )

            return F.transform(group_starts, slice_group)

        return let(
            let(prefix_scan(spans["end"], F.greatest), find_group_starts), split_groups
        )

    return let(sorted_spans, build_groups)


def _resolve_overlaps(group: Column) -> Column:
    def is_suppressed(span: Column, i: Column) -> Column:
        def suppresses_span(other: Column, j: Column) -> Column:
            has_priority = (
                other.certain
                | (other.score > span.score)
                | (other.score == span.score) & (j < i)
            )
            return (other.start < span.end) & (span.start < other.end) & has_priority

        return F.size(F.filter(group, suppresses_span)) > 0

    return F.filter(group, lambda span, i: span.certain | ~is_suppressed(span, i))


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans with a `[KIND]` placeholder.

    The text is split into characters once, because every substring call would rescan it from the start.
    """

    def build_redacted_text(inputs: Column) -> Column:
        def get_gap_before(i: Column, end: Column) -> Column:
            start = F.coalesce(
                F.array_max(F.get(inputs.groups, i - 1)["end"]), F.lit(0)
            )
            return F.array_join(F.slice(inputs.characters, start + 1, end - start), "")

        def redact_group(group: Column, i: Column) -> Column:
            return F.concat(
                get_gap_before(i, group[0].start),
                F.lit("["),
                F.upper(group[0].kind),
                F.lit("]"),
            )

        tail = get_gap_before(F.size(inputs.groups), F.size(inputs.characters))
        return F.concat(
            F.array_join(F.transform(inputs.groups, redact_group), ""), tail
        )

    inputs = F.struct(
        F.split(text, "").alias("characters"),
        _group_overlapping_spans(spans).alias("groups"),
    )
    return F.when(F.size(spans) > 0, let(inputs, build_redacted_text)).otherwise(text)
