"""Small test corpora. All texts in this directory are synthetic."""

import random
import re
from string import ascii_lowercase

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row name level shard n_shards count node root size digest label weight hits spans score predicted kept "
    "keep_id group_size n_words item_ids dropped_lines n_lines rate posterior domain copy given s m a.b _"
).split()


def make_documents(spark, texts):
    """Create a multi-partition DataFrame of ``texts`` with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def make_edge_case_documents(spark, text, other_text):
    """Create documents with duplicates, nulls, empty text and conflicting column names.

    ``text`` appears in a duplicated row and with a null ID; ``other_text`` reuses the duplicated ID.
    """
    rows = [(1, text), (1, text), (None, text), (1, other_text), (2, None), (3, "")]
    return with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_doc_id(df, *columns):
    """Collect one column, or a tuple of several, into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    values = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(values) == len(rows)
    return values


def collect_in_id_order(df, *columns):
    """Return the values of ``collect_by_doc_id`` as a list ordered by ``doc_id``."""
    return [value for _, value in sorted(collect_by_doc_id(df, *columns).items())]


def random_words(seed, n_words, alphabet=ascii_lowercase):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)]


def generate_prose(seed, n_words, language=0):
    """Generate random text from a 300-word vocabulary specific to ``language``."""
    return " ".join(
        random.Random(seed).choices(
            random_words(f"language {language}", 300), k=n_words
        )
    )


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def generate_fuzz_texts(seed, fragments, n_texts, max_fragments):
    """Generate texts by concatenating randomly chosen ``fragments``."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(max_fragments)))
        for _ in range(n_texts)
    ]


def regex_spans(text, rules):
    """Return (kind, start, end) spans, sorted by start and then by rule order.

    ``rules`` maps each kind to a (pattern, validator) pair.
    """
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
