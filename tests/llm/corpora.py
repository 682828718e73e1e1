"""Small synthetic corpora for tests."""

import random
import re

from txnrisk.sources.tables import create_small_dataframe

# Pass-through columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "score kept label words start key digest bucket place step rate copy_no whole_row parent shard".split()
SYLLABLES = ["ka", "lo", "mi", "ren", "su", "té", "va", "zon", "bi", "dra", "ñu", "pe"]


def random_text(num_words, seed, syllables=SYLLABLES):
    """Generate a text of `num_words` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def replace_random_words(text, num_replacements, seed):
    """Replace `num_replacements` randomly chosen words with random words."""
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = random_text(1, rng.random())
    return " ".join(words)


EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\v\f\r"),
    (-4, "12 + 7 = ?"),
    (-5, "Solo"),
    (-6, "ÉTÉ\xa0été 日本語 \x00 😀\r\n<|endoftext|>"),
    (-7, random_text(30_000, "long")),
    (-8, "x" * 5000),
    (-9, random_text(60, "twice")),
    (-9, random_text(60, "twice")),
    (-10, random_text(60, "one text")),
    (-10, random_text(60, "another text")),
    (None, random_text(60, "twice")),
    (None, None),
    (2**63 - 1, random_text(60, "twice")),
]


def make_documents_df(spark, rows, lang="string(NULL)", source="string(NULL)"):
    """Build a DataFrame of (id, text) rows, coalesced to three partitions, with metadata and conflicting columns."""
    df = create_small_dataframe(spark, rows, "doc_id BIGINT, text STRING").coalesce(3)
    metadata_exprs = [
        f"{lang} AS lang",
        f"{source} AS source",
        "bigint(length(text)) AS n_chars",
    ]
    return df.selectExpr(
        "*", *metadata_exprs, *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def make_labels_df(spark, rows):
    """Build a DataFrame of (id, label) rows, plus one row with a null ID and one with a null label."""
    return create_small_dataframe(
        spark, [*rows, (None, 1), (-5, None)], "doc_id BIGINT, label INT"
    ).coalesce(1)


def extract_words(text, lower_case=False, pattern=r"[^ \t-\r]+"):
    """Split text into words, optionally lowercasing ASCII letters."""
    return re.findall(
        pattern, (text or "").encode().lower().decode() if lower_case else text or ""
    )


def sorted_rows(rows):
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
