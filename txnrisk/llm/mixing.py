"""Source mixing to target weights by Poisson resampling.

A source's sampling rate is its target volume divided by its actual volume. Each document's copy count is drawn
from a Poisson distribution with that mean, using inverse transform sampling on a hash of its id. Sampling is
therefore deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from txnrisk.functions.draws import DEFAULT_SEED, random_fraction, random_sort_key
from txnrisk.functions.sql import literal, named_columns, quote, with_columns
from txnrisk.llm.corpus import DOC_ID, TEXT, WHOLE_ROW, select_texts
from txnrisk.operators.skew import MeasuredTable, lookup_join
from txnrisk.sources.tables import create_small_dataframe
from txnrisk.sources.workspace import materialize

SIZE_EXPONENT = 0.5
ADDED_COLUMNS = ("target_weight", "rate", "copy_no", "shuffle_key")

# A document is replicated within its partition unless its source's rate or its copy count exceeds these limits.
MAX_LOCAL_RATE = 8
MAX_LOCAL_COPIES = 1024
# Above those limits, copies are generated in blocks of about this size, repartitioned across all cores.
BLOCK_BYTES = 16 * 2**20
ROW_BYTES = 256
TASKS_PER_CORE = 4

_COPY_BYTES = f"octet_length({TEXT}) + {ROW_BYTES}L"
_DOC_KEY = f"coalesce({DOC_ID}, xxhash64({TEXT}))"
_SOURCE_KEY = "coalesce(concat('=', CAST(source AS STRING)), '') AS source_key"

# Counts further than this from the mean have a probability below the resolution of a 53-bit uniform draw.
_POISSON_TAIL_WIDTH = "(10 * sqrt(rate) + 20)"
_CANDIDATE_COUNTS = "sequence(fewest + 1, most)"
_POISSON_CDF_STEP = (
    "sums.mass * rate / k AS mass, sums.total + sums.mass * rate / k AS total"
)


def _compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    size_exponent: float,
    epochs: float,
) -> MeasuredTable:
    """Compute each source's target weight, sampling rate, copy count range, and probability of the minimum count."""
    grouped_volumes = docs.selectExpr(
        _SOURCE_KEY, f"length({TEXT}) + 1L AS volume"
    ).groupBy("source_key")
    sources_df = grouped_volumes.agg(*named_columns(volume="sum(volume)"))
    if weights is None:
        sources_df = with_columns(
            sources_df, weight=f"pow(volume, {literal(float(size_exponent))})"
        )
    else:
        positive_weights = [
            (source, float(weight)) for source, weight in weights.items() if weight > 0
        ]
        weights_df = create_small_dataframe(
            docs.sparkSession, positive_weights, "source STRING, weight DOUBLE"
        )
        sources_df = sources_df.join(
            weights_df.selectExpr(_SOURCE_KEY, "weight"), "source_key", "left"
        )
    sources_df = materialize(sources_df, "source_volumes")
    total_volume, total_weight = sources_df.selectExpr(
        "sum(volume)", "sum(weight)"
    ).first()
    weighted_df = with_columns(
        sources_df.filter("weight > 0"),
        target_weight=f"weight / {literal(total_weight)}",
    )
    with_rates_df = with_columns(
        weighted_df,
        rate=f"target_weight * {literal(float(epochs * (total_volume or 0)))} / volume",
    )
    with_bounds_df = with_columns(
        with_rates_df,
        fewest=f"greatest(floor(rate - {_POISSON_TAIL_WIDTH}), 0)",
        most=f"ceil(rate + {_POISSON_TAIL_WIDTH})",
    )
    # Sum the probability masses relative to the first to avoid exp(-rate), which underflows for large rates.
    total_mass_expr = f"aggregate({_CANDIDATE_COUNTS}, struct(1D AS mass, 1D AS total), (sums, k) -> struct({_POISSON_CDF_STEP})).total"
    rates_df = with_bounds_df.select(
        "source_key",
        "target_weight",
        "rate",
        "fewest",
        "most",
        *named_columns(first_mass=f"1 / {total_mass_expr}"),
    )
    return MeasuredTable.store(rates_df, "source_rates")


def _split_into_copy_blocks(
    rows: DataFrame, is_hot: str, summary_df: DataFrame
) -> DataFrame:
    """Split rows with `identity`, `copy_bytes` and `copies` into blocks of `copies` starting at `first_copy`.

    A row remains a single block in its partition unless it matches `is_hot`. `summary_df` is a narrow table that
    must contain a hot row whenever `rows` does. It is checked first to avoid needlessly scanning the texts.
    """
    unsplit_df = with_columns(rows, first_copy="0L")
    if summary_df.filter(is_hot).isEmpty():
        return unsplit_df
    copies_per_block = f"greatest({BLOCK_BYTES} div copy_bytes, 1)"
    exploded_df = with_columns(
        rows.filter(f"{is_hot} AND copies > 0"),
        first_copy=f"explode(sequence(0L, copies - 1, {copies_per_block}))",
    )
    blocks = with_columns(
        exploded_df, copies=f"least({copies_per_block}, copies - first_copy)"
    )
    # The blocks are still small here, so without an explicit partition count Spark would coalesce them into a few tasks.
    num_partitions = TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    return unsplit_df.filter(f"NOT ({is_hot})").unionByName(
        blocks.repartition(num_partitions, "identity", "first_copy")
    )


def _explode_copies(blocks: DataFrame, seed: int) -> DataFrame:
    """Explode each block into one row per copy, adding `copy_no` and `shuffle_key`."""
    copies_df = blocks.selectExpr(
        "*", "posexplode(array_repeat(true, int(copies))) AS (place, is_copy)"
    )
    indexed_df = with_columns(copies_df, copy_no="int(first_copy + place)")
    return with_columns(
        indexed_df,
        shuffle_key=random_sort_key(seed, "mix order", "identity", "copy_no"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    size_exponent: float = SIZE_EXPONENT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resample and shuffle the documents so that each `source`'s share of the characters matches its weight.

    The expected output volume is `epochs` times the input's. Weights are normalised over the sources present, and
    unlisted sources are dropped. Without `weights`, a source's weight is its volume to the power `size_exponent`.
    The result has the input columns plus `ADDED_COLUMNS`, which replace any of the same name. It is sorted by
    `shuffle_key`, which spreads out the copies of each document.

    A null source is treated as a separate source. A text's volume is its length plus one, so null and empty texts
    are sampled too. Long texts are not truncated. Rows with the same id share a random draw, and rows with a null
    id are keyed by their text. The result is empty if the input is empty or has no source with a positive weight.
    """
    if not all(
        math.isfinite(value) and value >= 0
        for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError("Weights and epochs must be finite and not negative")
    keyed_df = docs.selectExpr(
        WHOLE_ROW,
        _SOURCE_KEY,
        f"{_DOC_KEY} AS identity",
        f"{_COPY_BYTES} AS copy_bytes",
    )
    rates = _compute_source_rates(docs, weights, size_exponent, epochs)
    with_rates_df = lookup_join(keyed_df, rates, ["source_key"], ["identity"])
    uniform_draw = random_fraction(seed, "mix count", "identity")
    initial_state = f"struct(first_mass AS mass, first_mass AS total, fewest AS copies, {uniform_draw} AS draw)"
    merge_expr = f"IF(sums.total > sums.draw, sums, struct({_POISSON_CDF_STEP}, k AS copies, sums.draw AS draw))"
    with_counts_df = with_columns(
        with_rates_df,
        copies=f"aggregate({_CANDIDATE_COUNTS}, {initial_state}, (sums, k) -> {merge_expr}).copies",
    )
    passthrough_columns = [
        f"whole_row.{quote(name)}"
        for name in docs.columns
        if name.lower() not in ADDED_COLUMNS
    ]
    blocks = _split_into_copy_blocks(
        with_counts_df, f"rate > {MAX_LOCAL_RATE}", rates.rows
    )
    return (
        _explode_copies(blocks, seed)
        .selectExpr(*passthrough_columns, *ADDED_COLUMNS)
        .orderBy("shuffle_key")
    )


def restore_shuffle_keys(mixed_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Renumber the copies in a mix stored without its shuffle keys, returning `doc_id`, `text` and `shuffle_key`."""
    texts = select_texts(mixed_df)
    count_agg = named_columns(copies="count(*)")
    distinct_df = with_columns(
        texts.groupBy("doc_id", "text").agg(*count_agg),
        identity=_DOC_KEY,
        copy_bytes=_COPY_BYTES,
    )
    blocks = _split_into_copy_blocks(
        distinct_df,
        f"copies > {MAX_LOCAL_COPIES}",
        texts.groupBy("doc_id").agg(*count_agg),
    )
    return _explode_copies(blocks, seed).select("doc_id", "text", "shuffle_key")
