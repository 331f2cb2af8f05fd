"""Text quality rules, applied as a cascade that short-circuits on the first rejection.

One pass over a sample measures each rule's cost and rejection rate. The rules then run in
descending order of rejections per unit cost, which is optimal for independent filters. Sampling
only affects rule order, never which rows are kept. Everything runs in Spark SQL with no shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    java_method,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tickloom.functions import bind, with_optimizer_barrier
from tickloom.llm.columns import (
    WORD_PATTERN,
    text_or_empty,
    unnest_columns,
    nest_columns,
)

TextMetrics = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate over :func:`compute_text_metrics`. Null results don't reject."""

    name: str
    rejects: Callable[[TextMetrics], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and evaluation time per row, measured on a sample."""

    rule: Rule
    rejection: float
    nanoseconds: float

    @property
    def rejection_per_cost(self) -> float:
        """Rejection rate per nanosecond, used to order the cascade."""
        return self.rejection / max(self.nanoseconds, 1.0)


BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 50),
    Rule("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule(
        "word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"]),
    ),
    Rule("few_letters", lambda m: 2 * m["n_letters"] < m["word_chars"]),
    Rule("shouting", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
)


def compute_text_metrics(text: Column, words: Column) -> dict[str, Column]:
    """Return metric expressions for a non-null text; only those referenced are evaluated.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` counts those that duplicate an
    earlier line. ``n_repeat_words`` counts the words covered by any repeated word trigram.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_lines": size(lines),
        "n_dup_lines": bind(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": _count_repeated_words(words),
        "n_letters": length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    return {"text": text, "words": words} | {
        name: n.cast("long") for name, n in counts.items()
    }


def estimate_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2000
) -> list[RuleEstimate]:
    """Profile each rule on about ``sample_rows`` random rows; return the most cost-effective first.

    Ties keep their input order. On an empty table, all rules tie.
    """
    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    sample = sample.select(text_or_empty().alias("text"))

    def profile_rules(words: Column) -> Column:
        metrics = compute_text_metrics(col("text"), words)
        return array(*(_time_rule(rule.rejects(metrics)) for rule in rules))

    trials_df = sample.select(bind(_words(col("text")), profile_rules).alias("trials"))
    means = trials_df.agg(
        *(
            array(
                *(avg(col("trials")[i][field]) for field in ("rejected", "nanoseconds"))
            )
            for i in range(len(rules))
        )
    ).first()
    estimates = [
        RuleEstimate(rule, rejection_rate or 0.0, nanoseconds or 0.0)
        for rule, (rejection_rate, nanoseconds) in zip(rules, means, strict=True)
    ]
    return sorted(estimates, key=lambda estimate: -estimate.rejection_per_cost)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the metrics named in ``report``.

    ``kept`` is true if the full text passes every rule. ``rejected_by`` names the first rule that
    rejected it; if several would, which one runs first depends on the measured costs. Reported
    metrics are computed once per row, and the others only when a rule that uses them is reached.

    Null text is treated as empty, which the default rules reject. Rows are evaluated
    independently, so duplicates are preserved and an empty input returns no rows.
    """
    ordered_rules = [
        estimate.rule for estimate in estimate_rules(docs, rules, sample_rows)
    ]
    text, words = col("text"), _words(col("text"))
    df = nest_columns(docs, text=text_or_empty())
    report_cols = {name: col(name) for name in report}
    if report:
        df = df.withColumn("words", with_optimizer_barrier(words))
        words = col("words")
        all_metrics = compute_text_metrics(text, words)
        df = df.withColumns({name: all_metrics[name] for name in report})

    def build_cascade(bound_words: Column) -> Column:
        metrics = compute_text_metrics(text, bound_words) | report_cols
        return coalesce(
            *(when(rule.rejects(metrics), rule.name) for rule in ordered_rules)
        )

    evaluated_df = df.withColumn("rejected_by", bind(words, build_cascade))
    reason = col("rejected_by")
    return unnest_columns(
        evaluated_df, **report_cols, kept=reason.isNull(), rejected_by=reason
    )


def _words(text: Column) -> Column:
    """Return the matches of ``WORD_PATTERN``, splitting on a literal space to avoid a regex."""
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are sorted as ``word word word position`` strings so that duplicates are adjacent.
    """
    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    trigrams = transform(
        first_words, lambda word, i: concat_ws(" ", word, words[i + 1], words[i + 2], i)
    )

    def find_duplicates(entries: Column) -> Column:
        def match_adjacent(phrases: Column) -> Column:
            return F.filter(
                entries,
                lambda _, i: phrases[i].isin(get(phrases, i - 1), get(phrases, i + 1)),
            )

        return bind(
            transform(entries, lambda x: substring_index(x, " ", 3)), match_adjacent
        )

    duplicates = bind(sort_array(trigrams), find_duplicates)
    starts = transform(duplicates, lambda x: substring_index(x, " ", -1).cast("int"))
    return size(
        array_distinct(flatten(transform(starts, lambda i: sequence(i, i + 2))))
    )


def _time_rule(predicate: Column) -> Column:
    """Evaluate a rule's predicate and measure the elapsed time on the executor."""

    def nano_time() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    readings = array(
        nano_time(), when(predicate, 1).otherwise(0).cast("long"), nano_time()
    )
    return bind(
        readings,
        lambda r: struct(r[1].alias("rejected"), (r[2] - r[0]).alias("nanoseconds")),
    )
