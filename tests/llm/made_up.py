"""Synthetic documents and test helpers. Contains no real text."""

import random

from finishline.session import create_small_dataframe

# Column names that collide with those the operators create.
CLASHING_COLUMNS = (
    "key",
    "row",
    "size",
    "digest",
    "spans",
    "words",
    "start",
    "label",
    "score",
    "epoch",
    "position",
    "a.b",
)
SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": "th ing er wh ou st",
    "bb": "ción ll ñ ado ue os",
    "cc": "sch ü keit ei zu ß",
}


def generate_prose(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate ``num_words`` words of one to six random syllables each."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 6))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for idx in rng.sample(range(len(words)), num_replacements):
        words[idx] = f"new{seed}x{idx}"
    return " ".join(words)


def with_clashing_columns(spark, rows, schema):
    """Create a DataFrame from the rows, adding a string column for each name in ``CLASHING_COLUMNS``."""
    extra_schema = ", ".join(f"`{name}` string" for name in CLASHING_COLUMNS)
    return create_small_dataframe(
        spark, [(*row, *CLASHING_COLUMNS) for row in rows], f"{schema}, {extra_schema}"
    )


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding the clashing columns."""
    return with_clashing_columns(
        spark, [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows], SCHEMA
    )


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect the selected columns as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows) -> list:
    """Sort rows by ``repr`` so that rows containing nulls are comparable."""
    return sorted(rows, key=repr)


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders IDs ascending, nulls last."""
    return doc_id is None, doc_id


LONG_TEXT = generate_prose(1, 60_000)
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "aa", "web"),
    (3, " \t\r\n\x0b\x0c ", "aa", None),
    (4, LONG_TEXT, "aa", "books"),
    (5, LONG_TEXT.replace(" ", " \n"), None, "books"),
    (6, generate_prose(2, 80), "aa", "web"),
    (6, generate_prose(2, 80), "aa", "web"),
    (6, generate_prose(3, 80), "aa", "web"),
    (None, generate_prose(2, 80), "aa", "web"),
    (None, generate_prose(4, 80, "bb"), "bb", None),
    (None, None, None, None),
    (-(2**63), "One", "aa", ""),
    (2**63 - 2, "ONE", "aa", "é"),
    (7, "Ünï code \x00 \U0001f600 ΣΑΣ", "cc", "é"),
    (8, generate_prose(5, 90, "bb"), "bb", None),
]
