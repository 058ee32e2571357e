"""Small test corpora. All words, insults and addresses in them are synthetic."""

import random
import re

from tests.support.frames import create_df

SYLLABLES = ["ka", "lo", "mi", "ten", "ur", "sa", "vé", "no", "pil", "da", "ße", "or"]
INSULTS = ["zzorg", "blerch", "quxwit"]
# Names that collide, case-insensitively, with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row_key",
    "Body",
    "score",
    "start",
    "label",
    "law",
    "copies",
    "copy_no",
    "place",
    "n",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "!!!",
    "one",
    "É é ǅ İ 😀\u00a0x\x00y",
    "a" * 300,
    "to be " * 80,
]


def prose(dice, words):
    """Generate sentences of random synthetic words."""
    tokens = [
        "".join(dice.choices(SYLLABLES, k=dice.randint(1, 3))) for _ in range(words)
    ]
    sentences = [" ".join(tokens[i : i + 9]).capitalize() for i in range(0, words, 9)]
    return ". ".join(sentences) + "."


def junk(dice, words):
    """Generate low-quality text: all caps, symbol-heavy or a single repeated word."""
    tokens = prose(dice, words).split()
    return dice.choice(
        ["!! ".join(tokens).upper(), " ### ".join(tokens), f"{tokens[1]} " * words]
    )


def insulting(dice, words):
    """Generate prose with one insult inserted at a random position."""
    tokens = prose(dice, words).split()
    tokens.insert(dice.randint(0, words), dice.choice(INSULTS))
    return " ".join(tokens)


def make_edge_case_rows():
    """Return rows covering null, empty and long texts, null and duplicate ids, and duplicates."""
    rng = random.Random(0)
    duplicate_text = prose(rng, 40)
    long_text = prose(rng, 250_000)
    rows = [
        (-5, duplicate_text),
        (-5, duplicate_text),
        (-5, prose(rng, 40)),
        (None, prose(rng, 40)),
        (-9, long_text),
    ]
    return [*enumerate(EDGE_CASE_TEXTS, start=10_000), *rows, (None, None)]


def documents(spark, rows):
    """Build a documents DataFrame from (id, text) or (id, text, source) tuples.

    The result includes ``CONFLICTING_COLUMNS`` and is coalesced to three partitions.
    """
    extra_ddl = ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS)
    padded_rows = [(*row, None)[:3] + tuple(CONFLICTING_COLUMNS) for row in rows]
    ddl = f"doc_id bigint, text string, source string, {extra_ddl}"
    return create_df(spark, ddl, padded_rows).coalesce(3)


def labels(spark, rows):
    return create_df(spark, "doc_id bigint, label int", rows)


def to_lowercase_bytes(text):
    return (text or "").encode().lower()


def words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", to_lowercase_bytes(text))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
