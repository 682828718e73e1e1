"""Test that token IDs match the reference tokenizer and round-trip through ORC files."""

import os
import random
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, random_text
from txnrisk.llm import tokenization
from txnrisk.llm.token_files import (
    ROWS_PER_INDEX_ENTRY,
    TOKENIZER_FILE,
    read_token_files,
    write_token_files,
)
from txnrisk.llm.tokenization import BatchEncoder

TEXT_FRAGMENTS = [
    *" \n\t\xa0 \u3000\x85\x1c\x00.'a3Éß—😀",
    "  ",
    "\n\n",
    "\r\n",
    "'s",
    "'ll",
    "日本",
    "<|endoftext|>",
]


def reference_token_ids(texts, file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def count_scanned_rows(df):
    """Execute a single-table query and return the number of rows output by its scan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(file, monkeypatch):
    monkeypatch.setattr(tokenization, "MAX_REMEMBERED_BYTES", 30_000)
    encoder = BatchEncoder(Path(os.environ["TOKENIZER_DIR"], file).read_text())
    rng = random.Random(0)
    for batch_size in (1, 1000, 1000, 1000):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=i % 12)) for i in range(batch_size)
        ]
        assert encoder.encode(pa.array(texts), 0).to_pylist() == reference_token_ids(
            texts, file
        )


def test_rare_words_do_not_overflow_cache_or_evict_common_words(monkeypatch):
    monkeypatch.setattr(tokenization, "MAX_REMEMBERED_BYTES", 30_000)
    encoder = BatchEncoder(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text()
    )
    cache_misses = []
    encode_pieces = encoder._encode_pieces

    def encode_pieces_spy(pieces):
        cache_misses.extend(pieces.to_pylist())
        return encode_pieces(pieces)

    monkeypatch.setattr(encoder, "_encode_pieces", encode_pieces_spy)
    for batch_index in range(20):
        texts = [f"{1000 * batch_index + i} common" for i in range(300)]
        assert encoder.encode(pa.array(texts), 0).to_pylist() == reference_token_ids(
            texts
        )
        assert encoder.remembered_bytes <= 30_000
    assert cache_misses.count(b" common") == 1


def test_discarded_encoders_do_not_leak_worker_memory():
    # Use a fresh process, since reusing memory freed by other tests could mask a leak.
    worker_script = """
import re
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from txnrisk.llm.tokenization import BatchEncoder
from txnrisk.llm.words import release_freed_memory

tokenizer = Tokenizer(models.BPE({symbol: no for no, symbol in enumerate(pre_tokenizers.ByteLevel.alphabet())}, []))
tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
texts = pa.array([" ".join(str(10**11 + no) for no in range(10_000))])
for _ in range(20):
    BatchEncoder(tokenizer.to_str()).encode(texts, 0)
    release_freed_memory()
    print(re.search(r"RssAnon:\\s+(\\d+)", Path("/proc/self/status").read_text())[1])
"""
    stdout = subprocess.check_output(
        [sys.executable, "-c", worker_script],
        cwd=Path(__file__).parents[2],
        timeout=300,
    )
    rss_kb = list(map(int, stdout.split()))
    assert rss_kb[-1] - rss_kb[4] < 20_000


def test_word_exceeding_cache_limit_is_fully_encoded(monkeypatch):
    monkeypatch.setattr(tokenization, "MAX_REMEMBERED_BYTES", 1000)
    encoder = BatchEncoder(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text()
    )
    texts = ["abc" * 1000]
    for _ in range(2):
        assert encoder.encode(pa.array(texts), 0).to_pylist() == reference_token_ids(
            texts
        )
        assert encoder.remembered_bytes <= 1000


def test_shards_form_contiguous_token_stream_in_doc_id_order(spark, tmp_path):
    rows = [(i * 37 % 100, random_text(i, i)) for i in range(100)] + EDGE_CASE_ROWS
    stored = (
        write_token_files(make_documents_df(spark, rows), str(tmp_path), shards=4)
        .orderBy("start")
        .collect()
    )
    expected = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or ""))
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in expected]
    assert [row.ids for row in stored] == reference_token_ids(
        [text for _, text in expected]
    )
    assert [row.start for row in stored] == [
        0,
        *(row.start + row.n_tokens for row in stored[:-1]),
    ]
    assert len(list(tmp_path.glob("tokens.orc/part-*"))) == 4


def test_orc_index_enables_row_skipping_in_shuffled_files(spark, tmp_path):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "xxhash64(id) AS place"
    )
    write_token_files(docs_df, str(tmp_path), order_by="place", stripe_bytes=20_000)
    (orc_file,) = map(orc.ORCFile, tmp_path.glob("tokens.orc/part-*"))
    assert orc_file.nstripes > 1 and orc_file.row_index_stride == ROWS_PER_INDEX_ENTRY
    assert (
        read_token_files(spark, str(tmp_path)).filter("doc_id = 9999").first().ids
        == reference_token_ids(["9999"])[0]
    )
    assert (
        count_scanned_rows(
            spark.read.orc(f"{tmp_path}/tokens.orc").filter("doc_id = 9999")
        )
        <= 3 * ROWS_PER_INDEX_ENTRY
    )


def test_empty_corpus_round_trips(spark, tmp_path):
    assert (
        write_token_files(make_documents_df(spark, []), str(tmp_path)).collect() == []
    )
