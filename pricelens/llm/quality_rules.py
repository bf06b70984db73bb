"""Quality filters for texts that are too short, too repetitive, or perplexity outliers for their language."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.arrays import (
    span_coverage_mask,
    is_run_start,
    salt_hashes,
    sort_hashes,
)
from pricelens.llm.frames import select_id_and_text, scratch_tables
from pricelens.llm.kneser_ney import (
    Trigrams,
    build_ngram_counts,
    language_key,
    log_perplexities,
    plan_passes,
)
from pricelens.llm.words import Words
from pricelens.operators.joins import with_group_values
from pricelens.workspace import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_METRICS_SCHEMA = (
    "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_perplexity double, log_reworded double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    Each language's log perplexity bounds are ``lower_fence`` interquartile ranges (IQRs) below the first quartile and
    ``upper_fence`` IQRs above the third. The IQR comes from the reworded perplexities, so shared passages don't
    inflate it. It is floored at ``min_range`` so that heavy duplication can't narrow the bounds to exclude all others.

    Counting and scoring each use up to ``passes`` passes, trading runtime for disk space without changing results.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    lower_fence: float = 3.0
    upper_fence: float = 3.0
    min_range: float = 0.25
    passes: int = 5


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and filter flags from ``doc_id``, ``text`` and ``lang``; other columns are ignored.

    ``word_chars`` counts code points in words, ``n_symbols`` characters in ``SYMBOLS``, ``n_dup_lines`` non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` words covered by repeated 5-grams. ``base_failed``
    flags texts that are too short or too repetitive. The rest are ``kept`` if their leave-one-out ``perplexity`` is
    between ``min_perplexity`` and ``max_perplexity``. A text below the lower bound is also kept if its
    ``reworded_perplexity`` shows that near duplicates are the only cause.

    Null texts have no words, so they fail and get null perplexities. Null languages share one model and one set of
    bounds. Duplicate texts count once in the model and get the same result. Empty input returns no rows. Texts are
    never split or truncated, so a task needs about 80 times a text's size in memory.
    """
    texts = select_id_and_text(docs, F.col("lang").cast("string"), language_key())
    passes, shards = plan_passes(texts, rules.passes)
    with scratch_tables(docs.sparkSession) as store_scratch:
        model = build_ngram_counts(
            texts.select("text", "language"), passes, shards, store_scratch
        )
        keys_fn = partial(_extract_model_keys, shards=shards)
        metrics_fn = partial(_compute_text_metrics, shards=shards)
        metrics_df = model.consult(texts, keys_fn, metrics_fn, _METRICS_SCHEMA, passes)
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    flagged_df = metrics_df.withColumn(
        "base_failed", (F.col("n_words") < max(rules.min_words, 1)) | is_repetitive
    )
    bounds_df = materialize(
        _compute_perplexity_bounds(flagged_df.filter("NOT base_failed"), rules)
    )
    within_bounds = F.expr(
        "log_perplexity <= high AND greatest(log_perplexity, log_reworded) >= low"
    )
    return with_group_values(flagged_df, bounds_df, ["lang"]).select(
        *flagged_df.drop("lang", "log_perplexity", "log_reworded").columns,
        (~F.col("base_failed") & within_bounds).alias("kept"),
        F.when(F.col("n_words") > 0, F.exp("log_perplexity")).alias("perplexity"),
        F.when(F.col("n_words") > 0, F.exp("log_reworded")).alias(
            "reworded_perplexity"
        ),
        F.exp("low").alias("min_perplexity"),
        F.exp("high").alias("max_perplexity"),
    )


def _compute_perplexity_bounds(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute IQR bounds from a histogram with 0.01-wide bins, which has at most a few thousand rows per language."""
    cols = ["log_perplexity", "log_reworded"]
    unpivoted_df = metrics_df.unpivot("lang", cols, "measure", "value")
    histogram = unpivoted_df.groupBy(
        "lang", "measure", F.round("value", 2).alias("step")
    ).count()
    agg_exprs = (
        f"percentile(if(measure = '{name}', step, NULL), array(0.25, 0.75), count) AS {name}"
        for name in cols
    )
    quartiles = histogram.groupBy("lang").agg(*map(F.expr, agg_exprs))
    q1 = F.col("log_perplexity")[0]
    q3 = F.col("log_perplexity")[1]
    iqr = F.greatest(
        F.expr("log_reworded[1] - log_reworded[0]"), F.lit(rules.min_range)
    )
    low = q1 - rules.lower_fence * iqr
    high = q3 + rules.upper_fence * iqr
    return quartiles.select("lang", low.alias("low"), high.alias("high"))


def _extract_model_keys(part: pa.RecordBatch, shards: int) -> np.ndarray:
    return Trigrams.of(Words(part["text"]), part["language"]).keys(shards)


def _compute_text_metrics(part: pa.RecordBatch, found: np.ndarray, shards: int) -> list:
    words = Words(part["text"])
    window_starts, window_hashes = words.windows(REPEAT_WINDOW)
    order, window_hashes = sort_hashes(
        salt_hashes(window_hashes, words.owners[window_starts])
    )
    is_group_start = is_run_start(window_hashes)
    repeat_starts = window_starts[
        order[~(is_group_start & np.roll(is_group_start, -1))]
    ]
    continuation_bytes = words.count_bytes(words.content & 0xC0 == 0x80)
    return [
        part["doc_id"],
        part["lang"],
        words.counts,
        words.per_text(words.ends - words.starts) - continuation_bytes,
        words.count_bytes(
            np.any([words.content == symbol for symbol in SYMBOLS], axis=0)
        ),
        words.repeated_lines(),
        words.per_text(
            span_coverage_mask(
                len(words.starts), repeat_starts, repeat_starts + REPEAT_WINDOW
            )
        ),
        *log_perplexities(words, part["language"], found, shards),
    ]
