"""Small synthetic corpora for the tests."""

import random
from string import ascii_lowercase

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """row id digest draw place size words repeats shard group node keys score n_tokens label
    weight taken target class_id fingerprint sequence_id start vector code original""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "?!",
    "12 34",
    "a",
    "\x00\x1c\x85\xa0  x　",
    "é é İ ß 👩‍👩‍👧 漢字かな",
    "it's 'tis we'll''ve <|endoftext|>'s",
    "x" * 30_000,
    "same line\n" * 3_000,
]


def generate_words(seed, count, alphabet=ascii_lowercase):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def prose(seed, count, alphabet=ascii_lowercase):
    return " ".join(generate_words(seed, count, alphabet))


def apply_random_edits(text, seed, num_edits):
    """Replace, delete or insert a word at each of ``num_edits`` random positions."""
    rng, words = random.Random(seed), text.split()
    for new_word in generate_words(f"edit {seed}", num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[new_word], [], [new_word, words[index]]]
        )
    return " ".join(words)


def documents(spark, rows):
    """Build a documents DataFrame from texts (IDs start at 0) or tuples of leading columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(2)


def make_edge_case_rows():
    """Return edge-case texts, plus a null ID, a duplicate row and an ID with two texts."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    return [
        *rows,
        (None, "no id at all"),
        (50, "sent twice"),
        (50, "sent twice"),
        (50, "another"),
    ]


def with_clashes(df):
    """Add columns that collide with operator column names, a dotted column and a map column."""
    extra_columns = [
        f"'mine' AS `{name}`"
        for name in (*CONFLICTING_COLUMNS, "a.b")
        if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns, "map('k', 1) AS tags")


def assert_extra_columns_preserved(result, *replaced_columns):
    preserved = result.select(
        *(
            f"`{name}`"
            for name in (*CONFLICTING_COLUMNS, "a.b")
            if name not in replaced_columns
        )
    )
    assert {value for row in preserved.collect() for value in row} == {"mine"}
    assert len(set(result.columns)) == len(result.columns)


def edit_distance(a, b):
    previous = list(range(len(b) + 1))
    for row, x in enumerate(a, 1):
        current = [row]
        for column, y in enumerate(b):
            indel_cost = min(previous[column + 1], current[-1]) + 1
            current.append(min(previous[column] + (x != y), indel_cost))
        previous = current
    return previous[-1]
