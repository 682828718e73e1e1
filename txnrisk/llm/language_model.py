"""Document scoring with a hashed maximum-entropy language model trained on the whole corpus.

A token's probability is P(class | context) times its smoothed share of the class's count. Word counts are exact
and stored in a table that grows with the corpus: common words are looked up in task memory, and rare words
through a join. Class-context weights are trained by iterative parameter mixing (McDonald et al., 2010): each task
runs gradient descent on its own shard, and Spark averages the updates before the next round of shards starts.
Word-context weights (`word_contexts`) are then fitted to the class model's residual error.

See `max_entropy` for the class model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.draws import DEFAULT_SEED, random_index, random_sort_key
from txnrisk.functions.sql import literal, named_columns, with_columns
from txnrisk.llm.corpus import select_texts
from txnrisk.llm.max_entropy import (
    BLOCK_ROWS,
    BRANCHING_FACTOR,
    NUM_CLASSES,
    ClassModel,
    WordClasses,
)
from txnrisk.llm.word_contexts import ContextLayout, WordContexts
from txnrisk.llm.words import (
    LOWER_CASE_MAP,
    TokenizedTexts,
    segment_offsets,
    iter_text_chunks,
)
from txnrisk.operators.skew import MeasuredTable, lookup_join
from txnrisk.session import clean_up_shuffle_files
from txnrisk.sources.workspace import materialize

SMOOTHING = 0.1
# This byte never occurs in UTF-8 text, so the end token cannot collide with a word.
END_TOKEN = b"\xff"

MAX_COMMON_WORDS = 2**19
MAX_COMMON_WORD_BYTES = 64
MIN_COMMON_FREQUENCY = 2.0**-23
CHUNKS_PER_DICTIONARY = 14

AVERAGING_ROUNDS = 3
SHARD_TOKENS = 4_000_000
MIN_SHARDS = 4
MAX_SHARDS = 2**14


def _tokens(chunk: pa.RecordBatch) -> TokenizedTexts:
    return TokenizedTexts.split(chunk["text"], LOWER_CASE_MAP, END_TOKEN)


def _count_tokens(texts: DataFrame) -> MeasuredTable:
    """Build the vocabulary table of distinct tokens (`word`) and their counts (`uses`)."""

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks in batched(iter_text_chunks(batches), CHUNKS_PER_DICTIONARY):
            counts = pa.chunked_array(
                [_tokens(chunk).strings().cast(pa.binary()) for chunk in chunks]
            ).value_counts()
            yield pa.record_batch(
                {"word": counts.field("values"), "uses": counts.field("counts")}
            )

    partial_counts_df = texts.select("text").mapInArrow(
        count_partition_tokens, "word BINARY, uses BIGINT"
    )
    return MeasuredTable.store(
        partial_counts_df.groupBy("word").agg(*named_columns(uses="sum(uses)")),
        "vocabulary",
    )


def _smoothed_class_counts(
    vocabulary_df: DataFrame, classes: WordClasses
) -> np.ndarray:
    """Return the smoothed token count of each class, reserving mass for one unknown word per class."""

    def count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_counts = np.zeros(NUM_CLASSES, np.int64)
        class_sizes = np.zeros(NUM_CLASSES, np.int64)
        for batch in batches:
            words = TokenizedTexts.split(batch["word"], LOWER_CASE_MAP)
            class_ids = classes.classify(words, words.hashes())
            np.add.at(token_counts, class_ids, batch["uses"].to_numpy())
            np.add.at(class_sizes, class_ids, 1)
        yield pa.record_batch(
            {
                "class_no": np.arange(NUM_CLASSES),
                "uses": token_counts,
                "members": class_sizes,
            }
        )

    partial_counts_df = vocabulary_df.mapInArrow(
        count_by_class, "class_no BIGINT, uses BIGINT, members BIGINT"
    )
    masses = (
        partial_counts_df.groupBy("class_no")
        .agg(*named_columns(mass=f"sum(uses) + {literal(SMOOTHING)} * sum(members)"))
        .toArrow()
    )
    return SMOOTHING + np.bincount(
        masses["class_no"].to_numpy(), masses["mass"].to_numpy(), NUM_CLASSES
    )


def _average_block_updates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Average the shards' updates to one block of weights, weighted by each shard's visit count per row."""
    weighted_sum = np.zeros((BLOCK_ROWS, BRANCHING_FACTOR))
    total_visits = np.zeros((BLOCK_ROWS, 1))
    for batch in batches:
        block_id = batch["block"][:1]
        for update_bytes, visit_bytes in zip(batch["change"], batch["visits"]):
            shard_visits = np.frombuffer(visit_bytes.as_py(), "<f4")[:, None]
            weighted_sum += shard_visits * np.frombuffer(
                update_bytes.as_py(), "<f2"
            ).reshape(weighted_sum.shape)
            total_visits += shard_visits
    yield pa.record_batch(
        {
            "block": block_id,
            "change": [
                (weighted_sum / np.maximum(total_visits, 1)).astype("<f4").tobytes()
            ],
        }
    )


def _run_averaging_round(model: ClassModel, shards: DataFrame) -> None:
    """Run gradient descent from the current weights on each partition, then apply the averaged update in place."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        update, visits = model.descend(map(_tokens, iter_text_chunks(batches)))
        update_blocks = [
            block.tobytes()
            for block in update.astype("<f2").reshape(-1, BLOCK_ROWS * BRANCHING_FACTOR)
        ]
        visit_blocks = [
            block.tobytes() for block in visits.astype("<f4").reshape(-1, BLOCK_ROWS)
        ]
        yield pa.record_batch(
            {
                "block": np.arange(len(visit_blocks)),
                "change": update_blocks,
                "visits": visit_blocks,
            }
        )

    updates_df = shards.select("text").mapInArrow(
        train_shard, "block BIGINT, change BINARY, visits BINARY"
    )
    weight_blocks = model.weights.reshape(-1, BLOCK_ROWS * BRANCHING_FACTOR)
    for block_id, update_bytes in (
        updates_df.groupBy("block")
        .applyInArrow(_average_block_updates, "block BIGINT, change BINARY")
        .collect()
    ):
        weight_blocks[block_id] += np.frombuffer(update_bytes, "<f4")


@dataclass(frozen=True)
class LanguageModel:
    """Trained weights, the full vocabulary, up to `MAX_COMMON_WORDS` common words, and the training token count."""

    model: ClassModel
    contexts: WordContexts
    vocabulary: MeasuredTable
    common: pa.Table
    train_tokens: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        mixing_steps: int = AVERAGING_ROUNDS,
        seed: int = DEFAULT_SEED,
    ) -> LanguageModel:
        """Count all tokens and train for one epoch, split into `mixing_steps` rounds for the class model.

        Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended per row.
        Rows are sharded by hash, so the model does not depend on the input's storage layout. Word-context weights
        are trained lazily by the `score` call that needs them, so `docs` must stay readable until then.
        """
        texts = select_texts(docs)
        vocabulary = _count_tokens(texts)
        train_tokens = vocabulary.rows.selectExpr("coalesce(sum(uses), 0)").first()[0]
        is_common = f"uses > {max(int(train_tokens * MIN_COMMON_FREQUENCY), 1)} AND length(word) <= {MAX_COMMON_WORD_BYTES}"
        common_words = (
            vocabulary.rows.filter(is_common)
            .orderBy(F.desc("uses"), "word")
            .limit(MAX_COMMON_WORDS)
            .toArrow()
        )
        classes = WordClasses.of(common_words["word"].combine_chunks())
        model = ClassModel(classes, _smoothed_class_counts(vocabulary.rows, classes))

        num_shards = min(
            MIN_SHARDS
            * math.ceil(train_tokens / (MIN_SHARDS * SHARD_TOKENS * mixing_steps)),
            MAX_SHARDS,
        )
        keyed_df = with_columns(
            texts, place=random_sort_key(seed, "descent order", "doc_id", "text")
        )
        for step in range(mixing_steps if num_shards else 0):
            round_df = keyed_df.filter(
                f"{random_index(mixing_steps, seed, 'mixing step', 'place')} = {step}"
            )
            sharded_df = round_df.repartitionById(
                num_shards,
                F.expr(f"int({random_index(num_shards, seed, 'shard', 'place')})"),
            )
            _run_averaging_round(model, sharded_df.sortWithinPartitions("place"))
        contexts = WordContexts.fit(
            texts,
            ContextLayout.sized(model, _tokens, train_tokens, vocabulary.count),
            seed,
        )
        return cls(
            model, contexts, vocabulary, common_words.combine_chunks(), train_tokens
        )

    def _score_common_words(self, docs: DataFrame, is_training: str) -> DataFrame:
        """Return each row's encoded text, its `rare` words, and partial scores that treat those words as unknown."""
        model = self.model
        encode = self.contexts.layout.coder()
        common_words = self.common

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup_words = common_words["word"].combine_chunks().cast(pa.large_binary())
            log_counts = np.log10(
                np.append(common_words["uses"].to_numpy(), 0) + SMOOTHING
            )
            for chunks in batched(
                iter_text_chunks(batches), CHUNKS_PER_DICTIONARY // 2
            ):
                tokens = [_tokens(chunk) for chunk in chunks]
                lookup_indices = pc.index_in(
                    pa.chunked_array([words.strings() for words in tokens]),
                    lookup_words,
                )
                chunk_ends = np.cumsum([words.firsts[-1] for words in tokens])
                for chunk, words, word_ids in zip(
                    chunks,
                    tokens,
                    np.split(lookup_indices.fill_null(-1).to_numpy(), chunk_ends),
                ):
                    rare_words = words.strings().filter(word_ids < 0).cast(pa.binary())
                    hashes = words.hashes()
                    classes = model.classes.classify(words, hashes)
                    yield pa.record_batch(
                        {
                            "doc_id": chunk["doc_id"],
                            **encode(words, hashes, classes),
                            "is_training": chunk["is_training"],
                            "n_tokens": words.counts(),
                            "log_counts": np.add.reduceat(
                                log_counts[word_ids], words.firsts[:-1]
                            ),
                            "log_factors": model.log10_factors(
                                words, classes, paired_only=True
                            ),
                            "rare": pa.ListArray.from_arrays(
                                segment_offsets(word_ids < 0)[words.firsts], rare_words
                            ),
                        }
                    )

        score_schema = (
            "n_tokens BIGINT, log_counts DOUBLE, log_factors DOUBLE, rare ARRAY<BINARY>"
        )
        texts = select_texts(docs, f"coalesce({is_training}, false) AS is_training")
        scored_df = texts.mapInArrow(
            score_partition,
            f"doc_id BIGINT, codes BINARY, waves BINARY, is_training BOOLEAN, {score_schema}",
        )
        # Materialize the row ids before using them as join keys, so a task retry cannot change them.
        indexed_df = with_columns(scored_df, row_no="monotonically_increasing_id()")
        clean_up_shuffle_files(docs.sparkSession)
        return materialize(indexed_df, "partial_scores", compression="zstd")

    def score(self, docs: DataFrame, is_training: str | None = None) -> DataFrame:
        """Score each row, returning `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity`.

        `base_score` and `score` are log10 probabilities under the smoothed unigram and full models, respectively.

        A null or empty text is scored as just the end token, and long texts are not truncated. Null or duplicate
        ids get no special handling, and identical texts get identical scores. Other columns are ignored, and empty
        input gives an empty result. A model trained on no rows has an empty vocabulary and uniform class probabilities.

        If `docs` includes the rows passed to `fit`, set `is_training` to a SQL predicate matching exactly those rows.
        This gives the same scores using a fraction of the disk space, because the largest weights are never stored.
        """
        partial_scores_df = self._score_common_words(docs, is_training or "false")
        rare_words_df = partial_scores_df.selectExpr("row_no", "explode(rare) AS word")
        use_hash_join = self.vocabulary.has_small_partitions
        matched_df = lookup_join(
            rare_words_df, self.vocabulary, ["word"], ["row_no"], hashed=use_hash_join
        ).filter("uses IS NOT NULL")
        rare_aggs = named_columns(
            rare_known="count(*)",
            rare_gain=f"sum(log10(uses / {literal(SMOOTHING)} + 1))",
        )
        doc_stats_df = with_columns(partial_scores_df, n_rare="size(rare)").drop(
            "rare", "codes", "waves"
        )
        token_count = partial_scores_df.selectExpr(
            "coalesce(sum(n_tokens), 0)"
        ).first()[0]
        gains_df = self.contexts.gains(
            partial_scores_df,
            token_count,
            has_training=is_training is not None,
            with_classes=True,
        )
        joined_df = doc_stats_df.join(
            matched_df.groupBy("row_no").agg(*rare_aggs), "row_no", "left"
        ).join(gains_df, "row_no", "left")
        log_total = math.log10(
            self.train_tokens + SMOOTHING * (self.vocabulary.count + 1)
        )
        scores_df = joined_df.select(
            "doc_id",
            "n_tokens",
            *named_columns(
                n_known="n_tokens - n_rare + coalesce(rare_known, 0)",
                base_score=f"log_counts + coalesce(rare_gain, 0) - n_tokens * {literal(log_total)}",
                score="log_counts + coalesce(rare_gain, 0) + log_factors + coalesce(context_gain, 0)",
            ),
        )
        return with_columns(scores_df, perplexity="pow(10, -score / n_tokens)")
