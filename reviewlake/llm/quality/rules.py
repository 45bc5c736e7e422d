"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Every rule has a series of cutoff levels from loose to strict (`rung` in column and method names). Labelled
documents that pass the fixed base rules are split by id into two folds, and each stratum, such as a
language, is then calibrated independently:

1. The design fold sets each rule's maximum level: the one that best separates bad documents from good.
2. All rules are tightened together, each capped at its maximum level. Each level gets an exact binomial test
   on the good documents of the holdout fold, and the stratum uses the last level before the first failure.

Levels are tested in a fixed sequence, which needs no multiple-testing correction, and the significance is
split equally across strata (Bonferroni). The bound therefore holds for all strata simultaneously at the
stated confidence; this is the "learn then test" framework of Angelopoulos et al. (2021). All labels are
used, and only counts are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    pandas_udf,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from reviewlake.llm.frames import (
    column,
    let,
    hash_to_unit_interval,
    pack_columns,
    unpack_columns,
)
from reviewlake.llm.quality.binomial import max_allowed_errors
from reviewlake.llm.quality.signals import SIGNALS, text_signals
from reviewlake.operators.skew import skew_join
from reviewlake.session import materialize

BASE_RULES = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

NUM_LEVELS = 32
_DESIGN_FOLD_FRACTION = 0.3
# Cost of rejecting a good document relative to keeping a bad one, used in the design fold.
_GOOD_DOCUMENT_WEIGHT = 3


@dataclass(frozen=True)
class Rule:
    """A rule that rejects a text when `measure`, an SQL expression over its signals, reaches the cutoff.

    Level 1 uses the `loose` cutoff, the last level uses `strict`, and level 0 disables the rule. The rule
    rejects high values if `loose > strict`, and low values otherwise. A null measure is never rejected.
    """

    name: str
    measure: str
    loose: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Return the cutoff for a level."""
        return when(level > 0, self.loose + (level - 1) * self._stride)

    def rung_of(self, cutoff: Column) -> Column:
        """Return the level for a cutoff, or null if the cutoff is null."""
        return F.round((cutoff - self.loose) / self._stride) + 1

    def first_rung(self) -> Column:
        """Return the lowest level that rejects a row, or null if none does."""
        level = ceil((expr(self.measure) - self.loose) / self._stride) + 1
        return when(level <= NUM_LEVELS, greatest(level, lit(1)).cast("int"))

    @property
    def _stride(self) -> float:
        return (self.strict - self.loose) / (NUM_LEVELS - 1)


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.5, 0.01),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.2),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.8, 0.2),
    Rule("capitals", "try_divide(n_upper_words, n_words)", 0.9, 0.1),
    Rule("long_words", "try_divide(word_chars, n_words)", 14.0, 6.0),
    Rule("short_words", "try_divide(word_chars, n_words)", 1.5, 4.0),
)


class ScreeningResult(NamedTuple):
    """Per-document verdicts, and per-stratum cutoffs with their holdout statistics."""

    verdicts: DataFrame
    cutoffs: DataFrame


def screen_by_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    label_col: str = "quality",
    *,
    rules: Sequence[Rule] = RULES,
    false_rejection_rate: float = 0.05,
    confidence: float = 0.95,
) -> ScreeningResult:
    """Calibrate cutoffs on the labels (1 for good, 0 for bad) and evaluate the rules on all documents.

    With probability `confidence`, the rules reject less than `false_rejection_rate` of the good documents
    that pass the base rules, in every stratum. A stratum with too few labels to certify this gets no cutoffs.

    The verdicts contain every input row, with the text dropped and the signals, `base_failed`, `failed_rules`
    and `kept` added, replacing any columns of the same names. Null and empty texts fail the base rules. Null
    is treated as a separate stratum. Null labels and ids are ignored, and an id with conflicting labels is
    treated as bad. Duplicate rows get the same verdict and count once in calibration.
    """
    signals_df = _materialize_signals(
        docs, text_col, stratum_col, rules, id=column(id_col)
    )
    doc_labels = labels.groupBy(column(id_col).alias("id")).agg(
        (F.min(column(label_col).cast("int")) > 0).alias("is_good")
    )
    labelled = (
        signals_df.where("NOT base_failed")
        .select("id", "stratum", "first_rungs")
        .join(doc_labels.dropna(), "id")
    )
    labelled = materialize(
        labelled.distinct().withColumn(
            "is_design", hash_to_unit_interval(col("id")) < _DESIGN_FOLD_FRACTION
        )
    )
    limits = materialize(_select_level_limits(labelled.where("is_design")))
    holdout_fold = labelled.where("is_good AND NOT is_design")
    certified = materialize(
        _certify_levels(holdout_fold, limits, false_rejection_rate, confidence)
    )

    rule_cutoffs = struct(
        *(
            rule.cutoff(certified.rungs[i]).alias(rule.name)
            for i, rule in enumerate(rules)
        )
    )
    report = certified.withColumns(
        {"stratum": col("stratum.name"), "cutoffs": rule_cutoffs}
    )
    report = report.select("stratum", "cutoffs", "holdout_size", "allowed_rejections")
    return ScreeningResult(_evaluate_rules(signals_df, report, rules), report)


def apply_cutoffs(
    docs: DataFrame,
    cutoffs: DataFrame,
    text_col: str = "text",
    stratum_col: str = "lang",
    *,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Evaluate unlabelled documents against `cutoffs` calibrated by `screen_by_rules` for the same `rules`.

    The result has the same format as that function's verdicts. Uncalibrated strata get only the base rules.
    The guarantee holds only to the extent that the documents share the distribution of the labelled ones.
    """
    return _evaluate_rules(
        _materialize_signals(docs, text_col, stratum_col, rules), cutoffs, rules
    )


def _materialize_signals(
    docs: DataFrame,
    text_col: str,
    stratum_col: str,
    rules: Sequence[Rule],
    **extra_cols: Column,
) -> DataFrame:
    """Materialize the rows with the text replaced by its signals and each rule's lowest rejecting level."""
    stratum = struct(column(stratum_col).alias("name"))
    signals_df = pack_columns(
        docs, [text_col], stratum=stratum, signals=text_signals(text_col), **extra_cols
    )
    signals_df = signals_df.select("*", "signals.*").drop("signals")
    first_levels = array(*(rule.first_rung() for rule in rules))
    return materialize(
        signals_df.withColumns(
            {"base_failed": expr(BASE_RULES), "first_rungs": first_levels}
        )
    )


def _evaluate_rules(
    signals_df: DataFrame, cutoffs: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    stratum = struct("stratum").cast(signals_df.schema["stratum"].dataType)
    levels = array(*(rule.rung_of(col("cutoffs")[rule.name]) for rule in rules))
    joined = skew_join(
        signals_df,
        cutoffs.select(stratum.alias("stratum"), levels.alias("rungs")),
        "stratum",
        "left",
    )
    failures = (
        when(joined.first_rungs[i] <= joined.rungs[i], rule.name)
        for i, rule in enumerate(rules)
    )
    failed_rules = array_compact(array(*failures))
    result_cols = {name: col(name) for name in (*SIGNALS, "base_failed")}
    return unpack_columns(
        joined,
        **result_cols,
        failed_rules=failed_rules,
        kept=~col("base_failed") & (F.size(failed_rules) == 0),
    )


def _select_level_limits(design_fold: DataFrame) -> DataFrame:
    """Return each stratum's `limits`: per rule, the median of the levels with the highest gain on the design fold."""
    gain = when(col("is_good"), -_GOOD_DOCUMENT_WEIGHT).otherwise(1)
    rejections = design_fold.select(
        "stratum", gain.alias("gain"), posexplode("first_rungs").alias("rule", "rung")
    )
    gains = _totals_by_level(rejections, ["stratum", "rule"], col("gain"))
    best_levels = F.filter(
        _all_levels(), lambda level: gains.totals[level] == array_max(gains.totals)
    )
    limit = let(
        best_levels, lambda levels: levels[((F.size(levels) - 1) / 2).cast("int")]
    )
    sorted_by_rule = sort_array(collect_list(struct("rule", limit.alias("limit"))))
    return gains.groupBy("stratum").agg(sorted_by_rule["limit"].alias("limits"))


def _certify_levels(
    holdout_fold: DataFrame, limits: DataFrame, rate: float, confidence: float
) -> DataFrame:
    """Return each stratum's certified level per rule (`rungs`), its holdout size and its allowed rejection count."""
    significance = (1 - confidence) / max(limits.count(), 1)

    @pandas_udf("long")
    def compute_allowed_rejections(sizes: pd.Series) -> pd.Series:
        return sizes.map(lambda size: max_allowed_errors(size, rate, significance))

    rejecting_levels = zip_with(
        "first_rungs", "limits", lambda level, limit: when(level <= limit, level)
    )
    rejections = skew_join(holdout_fold, limits, "stratum").withColumn(
        "rung", array_min(rejecting_levels)
    )
    stats = _totals_by_level(
        rejections, ["stratum", "limits"], lit(1)
    ).withColumnRenamed("overall", "holdout_size")
    stats = stats.withColumn(
        "allowed_rejections", compute_allowed_rejections("holdout_size")
    )
    # Rejection counts never decrease as the level rises, so the passing levels form a prefix.
    passing_count = F.size(
        F.filter("totals", lambda rejected: rejected <= col("allowed_rejections"))
    )
    stats = stats.withColumn("rung", greatest(passing_count - 1, lit(0)))
    return stats.withColumn(
        "rungs", transform("limits", lambda limit: least(limit, "rung"))
    )


def _totals_by_level(df: DataFrame, key_cols: list[str], value: Column) -> DataFrame:
    """Sum `value` per key: `overall` covers all rows, and `totals[r]` covers the rows rejected at level r."""
    sums = df.groupBy(*key_cols, "rung").agg(F.sum(value).alias("sum"))
    totals = (
        coalesce(F.sum(when(col("rung") <= level, col("sum"))), lit(0))
        for level in range(NUM_LEVELS + 1)
    )
    return sums.groupBy(*key_cols).agg(
        array(*totals).alias("totals"), F.sum("sum").alias("overall")
    )


def _all_levels() -> Column:
    return sequence(lit(0), lit(NUM_LEVELS))
