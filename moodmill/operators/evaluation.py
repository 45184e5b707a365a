"""Classifier evaluation metrics, computed from predictions or from logits recorded during training runs."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline_outer,
    lit,
    map_from_entries,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    try_divide,
    when,
)

from moodmill.functions.columns import sum_columns, is_finite_vector, to_fixed_point
from moodmill.functions.labels import (
    CLASS_IDS,
    N_CLASSES,
    argmax,
    class_name,
    cross_entropy,
    is_class_id,
    softmax,
)
from moodmill.functions.metrics import accuracy, macro_f1
from moodmill.operators.bounded import broadcast_summary
from moodmill.operators.ordering import (
    SLICE,
    compute_slice_boundaries,
    top_n_per_group,
    with_slices,
)
from moodmill.sources.scratch import checkpoint_dataframe

EPOCH_KEYS = ("run_id", "epoch")


def filter_valid_logits(logits_df: DataFrame) -> DataFrame:
    """Keep rows with a known class and six finite logits, and add ``prediction``. Duplicates are retained."""
    valid_df = logits_df.filter(
        is_class_id(col("label")) & is_finite_vector(col("logits"), N_CLASSES)
    )
    return valid_df.withColumn("prediction", argmax(col("logits")))


def deduplicate_predictions(logits_df: DataFrame) -> DataFrame:
    """Deduplicate valid rows, dropping the logits first to keep them out of the shuffle."""
    return (
        filter_valid_logits(logits_df)
        .select(*EPOCH_KEYS, "post_id", "label", "prediction")
        .distinct()
    )


def deduplicate_logits(logits_df: DataFrame) -> DataFrame:
    """Deduplicate valid rows and cast their logits to double."""
    logit_cols = [col("logits")[k].alias(f"logit_{k}") for k in CLASS_IDS]
    deduped_df = (
        filter_valid_logits(logits_df)
        .select(*EPOCH_KEYS, "post_id", "label", "prediction", *logit_cols)
        .distinct()
    )
    logits = array(*(col(f"logit_{k}").cast("double") for k in CLASS_IDS))
    return deduped_df.select(
        *EPOCH_KEYS, "post_id", "label", "prediction", logits.alias("logits")
    )


def filter_final_epochs(logits_df: DataFrame) -> DataFrame:
    """Keep all rows from each run's last epoch that contains valid rows."""
    final_epochs_df = (
        filter_valid_logits(logits_df)
        .groupBy("run_id")
        .agg(F.max("epoch").alias("epoch"))
    )
    return logits_df.join(
        broadcast_summary(final_epochs_df), list(EPOCH_KEYS), "left_semi"
    )


def compute_epoch_metrics(logits_df: DataFrame) -> DataFrame:
    """Compute accuracy, macro-F1 and loss per run and epoch, flagging each run's best epoch by macro-F1."""
    loss = avg(cross_entropy(col("logits"), col("label"))).alias("log_loss")
    metrics_df = (
        deduplicate_logits(logits_df)
        .groupBy(*EPOCH_KEYS)
        .agg(count("*").alias("n_posts"), accuracy(), macro_f1(), loss)
    )
    rank_window = Window.partitionBy("run_id").orderBy(
        to_fixed_point(col("macro_f1"), 9).desc(), "epoch"
    )
    return metrics_df.withColumn("is_best", row_number().over(rank_window) == 1)


def _count_confusion_cells(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return predictions_df.groupBy(*keys, "label", "prediction").agg(
        count("*").alias("n")
    )


def _build_confusion_arrays(
    cells_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate each group into ``cells``, a dense label-major array of all 36 counts, plus any ``extra_aggs``."""
    counts_by_index = map_from_entries(
        collect_list(struct(col("label") * N_CLASSES + col("prediction"), "n"))
    )
    cell_indices = sequence(lit(0), lit(N_CLASSES**2 - 1))
    dense_counts = transform(cell_indices, lambda i: coalesce(col("cells")[i], lit(0)))
    return (
        cells_df.groupBy(*keys)
        .agg(counts_by_index.alias("cells"), *extra_aggs)
        .withColumn("cells", dense_counts)
    )


def compute_confusion_matrix(
    predictions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all 36 confusion matrix cells per group, each with its share of the label's rows."""
    matrices_df = _build_confusion_arrays(
        _count_confusion_cells(predictions_df, keys), keys
    )
    cells_df = matrices_df.select(
        *keys, posexplode_outer("cells").alias("cell", "n_posts")
    ).select(
        *keys,
        floor(col("cell") / N_CLASSES).cast("int").alias("label"),
        (col("cell") % N_CLASSES).alias("prediction"),
        "n_posts",
    )
    label_total = F.sum("n_posts").over(Window.partitionBy(*keys, "label"))
    return cells_df.withColumn("label_share", try_divide("n_posts", label_total))


def build_classification_report(
    predictions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute precision, recall, F1 and support for each observed class, plus three summary rows per group."""
    n, zero = col("n"), lit(0).cast("long")
    true_positives = when(col("label") == col("prediction"), n).otherwise(zero)
    stacked_counts = stack(
        lit(2), "label", true_positives, n, zero, "prediction", zero, zero, n
    )
    class_metrics_df = (
        _count_confusion_cells(predictions_df, keys)
        .repartition(*keys)
        .select(*keys, stacked_counts.alias("class_id", "hits", "actual", "predicted"))
        .groupBy(*keys, "class_id")
        .agg(
            coalesce(try_divide(F.sum("hits"), F.sum("predicted")), lit(0.0)).alias(
                "precision"
            ),
            coalesce(try_divide(F.sum("hits"), F.sum("actual")), lit(0.0)).alias(
                "recall"
            ),
            (2 * F.sum("hits") / (F.sum("actual") + F.sum("predicted"))).alias("f1"),
            F.sum("actual").alias("support"),
            F.sum("hits").alias("hits"),
        )
    )
    metrics = ("precision", "recall", "f1")
    total_support = F.sum("support")
    null_metric = lit(None).cast("double")

    def build_summary_row(name: str, *values: Column) -> Column:
        metric_cols = (value.alias(metric) for value, metric in zip(values, metrics))
        return struct(
            lit(name).alias("line"), *metric_cols, total_support.alias("support")
        )

    class_row = struct(class_name(col("class_id")).alias("line"), *metrics, "support")
    report_rows = concat(
        sort_array(collect_list(struct("class_id", class_row.alias("cells"))))["cells"],
        array(
            build_summary_row("macro avg", *(avg(metric) for metric in metrics)),
            build_summary_row(
                "weighted avg",
                *(
                    F.sum(col(metric) * col("support")) / total_support
                    for metric in metrics
                ),
            ),
            build_summary_row(
                "accuracy", null_metric, null_metric, F.sum("hits") / total_support
            ),
        ),
    )
    return (
        class_metrics_df.groupBy(*keys)
        .agg(report_rows.alias("lines"))
        .select(*keys, inline_outer("lines"))
    )


def find_confident_errors(
    logits_df: DataFrame, raw_df: DataFrame, per_class: int = 20
) -> DataFrame:
    """Return the largest-margin misclassifications per label in each run's final epoch, with the raw post text."""
    margin = array_max("logits").cast("double") - col("logits")[col("label")].cast(
        "double"
    )
    errors_df = (
        filter_valid_logits(filter_final_epochs(logits_df))
        .filter(col("prediction") != col("label"))
        .select("run_id", "label", "post_id", "prediction", margin.alias("margin"))
        .distinct()
    )
    order_by = [desc("margin"), "post_id"]
    top_errors_df = broadcast_summary(
        top_n_per_group(
            errors_df, ["run_id", "label"], order_by, per_class, "error_rank"
        )
    )
    texts_df = raw_df.select("post_id", "text").join(
        top_errors_df, "post_id", "left_semi"
    )
    return top_errors_df.join(texts_df, "post_id", "left").select(
        "run_id", "label", "error_rank", "post_id", "prediction", "margin", "text"
    )


def compute_roc_auc(
    scored_df: DataFrame, keys: Sequence[str], probability: Column, is_positive: Column
) -> DataFrame:
    """Compute ROC AUC per group as the share of correctly ranked positive-negative pairs; ties count as half.

    Probabilities are compared to twelve decimal places. Pairs are never materialized: for each positive,
    lower-scoring negatives are counted first within its slice of the distinct scores, then in preceding slices.
    """
    score = to_fixed_point(probability, 12).cast("long").alias("score")
    count_aggs = count_if(is_positive).alias("n_positive"), count_if(
        ~is_positive
    ).alias("n_negative")
    counts_df = checkpoint_dataframe(scored_df.groupBy(*keys, score).agg(*count_aggs))
    positives = col("n_positive").cast("double")
    negatives = col("n_negative")

    def sum_concordant_pairs(
        df: DataFrame, group_keys: Sequence[str], order_col: str
    ) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*group_keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        n_concordant = col("wins") + positives * coalesce(
            F.sum(negatives).over(preceding_window), lit(0)
        )
        sum_aggs = [
            F.sum(name).alias(name) for name in ("n_positive", "n_negative", "wins")
        ]
        return df.withColumn("wins", n_concordant).groupBy(*group_keys).agg(*sum_aggs)

    sliced_df = with_slices(
        counts_df, "score", compute_slice_boundaries(counts_df, "score")
    ).withColumn("wins", positives * negatives / 2)
    totals_df = sum_concordant_pairs(
        sum_concordant_pairs(sliced_df, [*keys, SLICE], "score"), keys, SLICE
    )
    return totals_df.withColumn("auc", try_divide("wins", positives * negatives)).drop(
        "wins"
    )


def compute_class_roc_auc(logits_df: DataFrame) -> DataFrame:
    """Compute one-vs-rest ROC AUC for each class, per run and epoch."""
    scores_df = (
        deduplicate_logits(logits_df)
        .select(*EPOCH_KEYS, "label", softmax(col("logits")).alias("probabilities"))
        .select(
            *EPOCH_KEYS,
            "label",
            posexplode_outer("probabilities").alias("class_id", "probability"),
        )
    )
    return compute_roc_auc(
        scores_df,
        [*EPOCH_KEYS, "class_id"],
        col("probability"),
        col("label") == col("class_id"),
    )


def compare_runs(logits_df: DataFrame) -> DataFrame:
    """Compute the contingency table and McNemar's statistic for each pair of runs on shared final-epoch posts.

    Posts are first aggregated by their outcome pattern across all runs, so run pairs are generated per pattern.
    """
    outcome = struct("run_id", (col("label") == col("prediction")).alias("right"))
    patterns_df = (
        filter_valid_logits(filter_final_epochs(logits_df))
        .groupBy("post_id")
        .agg(sort_array(collect_set(outcome)).alias("outcomes"))
        .groupBy("outcomes")
        .count()
    )
    remaining_outcomes = F.slice("outcomes", col("place") + 2, size("outcomes"))
    pairs_df = patterns_df.select(
        "*", posexplode("outcomes").alias("place", "a")
    ).withColumn("b", explode(remaining_outcomes))

    def count_posts(a_correct: bool, b_correct: bool) -> Column:
        is_match = (col("a.right") == a_correct) & (col("b.right") == b_correct)
        return F.sum(when(is_match, col("count")).otherwise(0))

    gain = (count_posts(False, True) - count_posts(True, False)).cast("double")
    return pairs_df.groupBy(
        col("a.run_id").alias("run_a"), col("b.run_id").alias("run_b")
    ).agg(
        F.sum("count").alias("n_shared"),
        count_posts(True, True).alias("both_right"),
        count_posts(True, False).alias("only_a_right"),
        count_posts(False, True).alias("only_b_right"),
        count_posts(False, False).alias("both_wrong"),
        (gain / F.sum("count")).alias("accuracy_gain"),
        try_divide(
            gain * gain, count_posts(True, False) + count_posts(False, True)
        ).alias("mcnemar"),
    )


def _compute_bootstrap_bounds(
    cell_counts: np.ndarray, n_resamples: int, seed: int
) -> list[float]:
    """Return the 2.5th and 97.5th percentiles of accuracy, then of macro-F1, over resampled confusion matrices."""
    n = cell_counts.sum()
    matrices = (
        np.random.default_rng(seed)
        .multinomial(n, cell_counts / n, n_resamples)
        .reshape(-1, N_CLASSES, N_CLASSES)
    )
    true_positives = matrices.diagonal(axis1=1, axis2=2)
    f1_denominator = matrices.sum(axis=1) + matrices.sum(axis=2)
    mean_f1 = (2 * true_positives / np.maximum(f1_denominator, 1)).sum(axis=1) / (
        f1_denominator > 0
    ).sum(axis=1)
    return (
        np.percentile([true_positives.sum(axis=1) / n, mean_f1], [2.5, 97.5], axis=1)
        .T.ravel()
        .tolist()
    )


def compute_bootstrap_intervals(
    predictions_df: DataFrame,
    keys: Sequence[str],
    n_resamples: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """Compute accuracy and macro-F1 per group, each with a 95% bootstrap confidence interval.

    Both metrics depend only on the confusion matrix, and sampling rows with replacement is equivalent to a
    multinomial draw over its cells, so the rows are counted once and only the 36 counts are resampled.
    """

    @arrow_udf("array<double>")
    def compute_bounds(matrices: pa.Array) -> pa.Array:
        intervals = [
            _compute_bootstrap_bounds(np.array(cell_counts), n_resamples, seed)
            for cell_counts in matrices.to_pylist()
        ]
        return pa.array(intervals, pa.list_(pa.float64()))

    metric_aggs = [F.sum("n").alias("n_posts"), accuracy("n"), macro_f1("n")]
    metrics_df = _build_confusion_arrays(
        _count_confusion_cells(predictions_df, keys), keys, *metric_aggs
    ).withColumn("bounds", compute_bounds("cells"))
    return metrics_df.selectExpr(
        *keys,
        "n_posts",
        "accuracy",
        "bounds[0] AS accuracy_low",
        "bounds[1] AS accuracy_high",
        "macro_f1",
        "bounds[2] AS macro_f1_low",
        "bounds[3] AS macro_f1_high",
    )


def agreement(
    predictions_df: DataFrame, keys: Sequence[str], first_col: str, second_col: str
) -> DataFrame:
    """Compute the agreement rate and Cohen's kappa between two class id columns, per group."""
    n = count("*")
    n_agree = count_if(col(first_col) == col(second_col))
    chance_agreement = sum_columns(
        count_if(col(first_col) == k) / n * (count_if(col(second_col) == k) / n)
        for k in CLASS_IDS
    )
    return predictions_df.groupBy(*keys).agg(
        n.alias("n_requests"),
        n_agree.alias("n_agree"),
        (n_agree / n).alias("agreement"),
        try_divide(n_agree / n - chance_agreement, 1 - chance_agreement).alias("kappa"),
    )
