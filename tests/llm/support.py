"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random

from pyspark.sql.functions import lit

from moodmill.llm.tables import SCHEMAS
from tests.support import frame

_SHORT_WORDS = "the of and to in is it as on by for was".split()
_SYLLABLES = "ka lo mi ren tas vel dor pi shu nem gra fo é ñu".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id row cell level part fingerprint component_id kept probability n_tokens profile topic held_out block hash "
    "text_hash lines removed rules seeds item found_id quality_score draw votes count slice digest original payload "
    "vector links copies"
).split()


def prose(seed, n_words=120, words_per_line=40):
    """Generate synthetic sentences that resemble natural language."""
    rng = random.Random(seed)
    parts = []
    starts_sentence = True
    for i in range(1, n_words + 1):
        is_short = rng.random() < 0.35
        word = (
            rng.choice(_SHORT_WORDS)
            if is_short
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        ends_sentence = i % words_per_line == 0 or i == n_words or rng.random() < 0.08
        parts += [
            word.capitalize() if starts_sentence else word,
            "." * ends_sentence,
            " " if i % words_per_line else "\n",
        ]
        starts_sentence = ends_sentence
    return "".join(parts).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "Two Words",
    "ÉCOLE İstanbul ΣΑΣ straße 漢字かな 😀 a b c\x1cd\x00e",
    "w" * 5000 + " " + "w" * 4999 + "v",
    "again " * 3000,
    prose("long", 150_000),
]


def documents(spark, texts, ids=None):
    """Build a documents DataFrame from ``texts``, spread across a few partitions."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (i, text, "en", "web", None if text is None else len(text))
        for i, text in zip(ids, texts)
    ]
    return frame(spark, SCHEMAS["documents"], rows).repartition(3)


def with_clashing_columns(rows):
    return rows.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def collect_by_key(rows, key="doc_id"):
    return {row[key]: row for row in rows.collect()}


def reference_connected_components(ids, edges):
    """Compute connected components by propagating the minimum ID along edges."""
    component = {i: i for i in ids}
    while unmerged_edges := [(a, b) for a, b in edges if component[a] != component[b]]:
        for a, b in unmerged_edges:
            component[a] = component[b] = min(component[a], component[b])
    return component
