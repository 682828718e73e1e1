"""Rule-based quality filtering with a guaranteed bound on the false rejection rate, in pure Spark SQL.

The cutoffs of all rules tighten together along a grid that is fixed in advance, so every labelled document
can serve as holdout data. For each stratum and step, an exact binomial test checks whether the false rejection
rate might exceed the limit (Angelopoulos et al., "Learn then Test", 2021). The steps are nested, so
fixed-sequence testing needs no multiple-testing correction; a Bonferroni correction is applied across strata.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from txnrisk.functions.sql import array_of, literal, named_columns, quote, with_columns
from txnrisk.llm.corpus import select_texts
from txnrisk.operators.skew import MeasuredTable, lookup_join
from txnrisk.sources.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_FALSE_REJECTION = 0.05
ERROR_PROBABILITY = 0.05
CUTOFF_STEPS = 20

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"


class Rule(NamedTuple):
    """A quality signal computed from the `text_statistics` counts, with its most lenient and strictest cutoffs.

    The cutoff is an upper bound on the signal if `lenient > strict`, and a lower bound otherwise.
    """

    name: str
    signal: str
    lenient: float
    strict: float

    def cutoff(self, step: str) -> str:
        """Return the SQL expression for the cutoff at a step from 0 to `CUTOFF_STEPS`."""
        return f"round({literal(self.lenient)} + {literal((self.strict - self.lenient) / CUTOFF_STEPS)} * {step}, 9)"

    def is_broken(self, step: str) -> str:
        """Return a SQL predicate for a violation of the rule at `step`; false if the signal or step is null."""
        cutoffs = array_of(self.cutoff(str(i)) for i in range(CUTOFF_STEPS + 1))
        return f"coalesce({self.signal} {'>' if self.lenient > self.strict else '<'} {cutoffs}[{step}], false)"


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 1.0, 0.1),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.8, 0.2),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.3),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.5, 0.3),
    Rule("long_words", "try_divide(word_chars, n_words)", 20.0, 10.0),
    Rule("short_words", "try_divide(word_chars, n_words)", 1.5, 3.0),
)


def _with_repeat_count(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`. Sort trigram hashes to find the few candidate repeats, then sort those by text to confirm."""
    start = f"int(key & {2**32 - 1})"
    hash_trigram = (
        "(word, i) -> shiftleft(xxhash64(word, words[i + 1], words[i + 2]), 32) | i"
    )
    same_hash = " OR ".join(
        f"shiftrightunsigned(key ^ get(keys, i {sign} 1), 32) = 0" for sign in "-+"
    )
    trigram = f"key -> struct(concat_ws(' ', {', '.join(f'words[{start} + {offset}]' for offset in range(3))}) AS phrase"
    same_trigram = " OR ".join(
        f"found.phrase = get(suspects, i {sign} 1).phrase" for sign in "-+"
    )
    newly_covered = (
        "transform(starts, (start, i) -> least(3, start - get(starts, i - 1)))"
    )
    for name, expression in {
        "keys": f"sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), {hash_trigram}))",
        "suspects": f"sort_array(transform(filter(keys, (key, i) -> {same_hash}), {trigram}, {start} AS start)))",
        "starts": f"sort_array(filter(suspects, (found, i) -> {same_trigram}).start)",
        "n_repeat_words": f"aggregate({newly_covered}, 0L, (total, covered) -> total + covered)",
    }.items():
        df = with_columns(df, **{name: expression})
    return df


def text_statistics(docs: DataFrame, stratum: str | None = "lang") -> DataFrame:
    """Return `doc_id`, `stratum` (string, '' for null), `BASE_COUNTS`, `n_lines`, `n_capitals` and `base_failed` per row."""
    stratum_expr = (
        "''" if stratum is None else f"coalesce(CAST({quote(stratum)} AS STRING), '')"
    )
    tokenized = with_columns(
        select_texts(docs, f"{stratum_expr} AS stratum"),
        words=f"regexp_extract_all(text, {_WORD_PATTERN}, 0)",
        lines=f"filter(split(text, chr(10)), line -> line RLIKE {_WORD_PATTERN})",
        n_symbols="bigint(regexp_count(text, '[#*$%&|<>]'))",
        n_capitals=r"bigint(regexp_count(text, r'\p{Lu}'))",
    )
    counts = with_columns(
        tokenized,
        n_words="bigint(size(words))",
        word_chars="bigint(length(concat_ws('', words)))",
        n_lines="bigint(size(lines))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
    )
    base_failed = named_columns(
        base_failed=f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return _with_repeat_count(counts).select(
        "doc_id", "stratum", *BASE_COUNTS, "n_lines", "n_capitals", *base_failed
    )


def _log_factorial(value: str) -> str:
    """Build SQL for ln(value!). Above 20, three terms of Stirling's series are accurate to twelve digits."""
    x = f"double({value})"
    series = f"1 / (12 * {x}) - 1 / (360 * pow({x}, 3)) + 1 / (1260 * pow({x}, 5))"
    stirling = f"({x} + 0.5D) * ln({x}) - {x} + {literal(math.log(2 * math.pi) / 2)} + {series}"
    return f"IF({value} <= 20, ln(factorial(int({value}))), {stirling})"


def binomial_p_value(events: str, trials: str, rate: float) -> str:
    """Build SQL for the probability of at most `events` in `trials` at `rate`; 1 at or above the mean.

    Terms are summed downwards from `events` until they are negligible in double precision.
    """
    log_coefficient = f"{_log_factorial(trials)} - {_log_factorial(events)} - {_log_factorial(f'({trials} - {events})')}"
    log_prob = f"{events} * {literal(math.log(rate))} + ({trials} - {events}) * {literal(math.log1p(-rate))}"
    tail_range = f"sequence({events}, greatest(floor({events} - 10 * sqrt({events}) - 50), 0), -1L)"
    term = f"sums.term * k / ({trials} - k + 1) * {literal((1 - rate) / rate)}"
    add_term = f"(sums, k) -> struct({term} AS term, sums.total + {term} AS total)"
    relative_sum = (
        f"aggregate({tail_range}, struct(1D AS term, 1D AS total), {add_term}).total"
    )
    return f"IF({events} < {trials} * {literal(rate)}, exp({log_coefficient} + {log_prob}) * {relative_sum}, 1D)"


def select_cutoffs(
    statistics: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error_probability: float = ERROR_PROBABILITY,
) -> DataFrame:
    """Return `step`, `cutoffs` in rule order and the holdout test results for each stratum with a passing step.

    The guarantee holds for all passing steps simultaneously, so the one with the fewest holdout errors is
    selected. Ties go to the strictest step.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_probability < 0.5):
        raise ValueError(
            "max_false_rejection must lie in (0, 1) and error_probability in (0, 0.5)"
        )
    doc_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named_columns(is_good="max(label) = 1"))
    )
    holdout = (
        statistics.filter("doc_id IS NOT NULL AND NOT base_failed")
        .join(doc_labels, "doc_id")
        .distinct()
    )
    is_rejected = " OR ".join(rule.is_broken("step") for rule in rules)
    outcomes = with_columns(
        with_columns(holdout, step=f"explode(sequence(0, {CUTOFF_STEPS}))"),
        rejected=is_rejected,
    )
    count_aggs = named_columns(
        n_good="count_if(is_good)",
        good_rejected="count_if(is_good AND rejected)",
        errors="count_if(is_good = rejected)",
    )
    step_counts = MeasuredTable.store(
        outcomes.groupBy("stratum", "step").agg(*count_aggs), "rule_ladder"
    )
    alpha = error_probability / max(step_counts.count // (CUTOFF_STEPS + 1), 1)
    p_values = with_columns(
        step_counts.rows,
        p_value=binomial_p_value("good_rejected", "n_good", max_false_rejection),
    )
    best_step_agg = named_columns(
        best="min_by(struct(step, n_good, good_rejected, p_value), struct(errors, -step))"
    )
    best_steps = (
        p_values.filter(f"p_value <= {literal(alpha)}")
        .groupBy("stratum")
        .agg(*best_step_agg)
        .select("stratum", "best.*")
    )
    return with_columns(
        best_steps, cutoffs=array_of(rule.cutoff("step") for rule in rules)
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str | None = "lang",
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error_probability: float = ERROR_PROBABILITY,
) -> DataFrame:
    """Return `doc_id`, `BASE_COUNTS`, `base_failed`, `kept`, `stratum`, `step` and `broken_rules` per row.

    `labels` has `doc_id` and `label`, 1 for good. Short or highly repetitive texts always fail the base check.
    With probability at least 1 - `error_probability`, the rules reject at most `max_false_rejection` of the other
    good documents in every stratum simultaneously, assuming labelled documents are sampled independently from
    their stratum. If a stratum has too few labels for this guarantee, `step` is null and only the base check applies.

    Null or empty texts have no words and fail. Long texts are not truncated. A null stratum is treated as ''.
    A signal equal to its cutoff passes. Rows with a null id or label are evaluated but not used for calibration;
    duplicate rows are each evaluated but count once for calibration. Other columns are ignored. Empty input
    gives empty output.
    """
    statistics = materialize(text_statistics(docs, stratum), "text_statistics")
    cutoffs = select_cutoffs(
        statistics, labels, rules, max_false_rejection, error_probability
    )
    steps = MeasuredTable.store(cutoffs.select("stratum", "step"), "rule_steps")
    violations = ", ".join(
        f"IF({rule.is_broken('step')}, {literal(rule.name)}, NULL)" for rule in rules
    )
    joined = lookup_join(statistics, steps, ["stratum"], ["doc_id"])
    evaluated = with_columns(joined, broken_rules=f"concat_ws(',', {violations})")
    is_kept = named_columns(kept="NOT base_failed AND broken_rules = ''")
    return evaluated.select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        *is_kept,
        "stratum",
        "step",
        "broken_rules",
    )
