"""Detect person names among a corpus's capitalised words, using only built-in Spark functions.

A person is recognised by a title, or by a known given name followed by more name words. Each word
of the name is then matched throughout the corpus, even on its own or in uppercase. A word that is
mostly lowercase in the corpus, such as Brown, only matches after a title or next to another name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from panelcast.functions.expressions import case_when, literal
from panelcast.llm.entities import END, START
from panelcast.llm.frames import salted_join, settle
from panelcast.operators.relational import (
    MAX_BROADCAST_KEYS,
    add_columns,
    aggregate,
    select,
)
from panelcast.workspace import materialize_with_metrics

# Honorifics that mark the next capitalised word as a name, keyed by the gender they indicate.
TITLES = {
    "female": "Frau Madame Miss Mme Mrs Ms Señora Sra",
    "male": "Herr Monsieur Mr Señor Sr",
    None: "Dr Prof",
}

# Lowercase particles that can precede a surname.
PARTICLES = ("da", "de", "de la", "del", "di", "du", "van", "van der", "von", "von der")

# Function words that end a name even when capitalised, as in a heading.
FUNCTION_WORDS = (
    "And But For From In Is Of On Or That The This Was With Das Der Die Und Et Les Los"
)

_TITLE_ALTERNATION = "|".join(" ".join(TITLES.values()).split())
_TITLE_PATTERN = rf"(?:{_TITLE_ALTERNATION})\.? "
_NON_NAME_LOOKAHEAD = (
    rf"(?!(?iu:{_TITLE_ALTERNATION}|{'|'.join(FUNCTION_WORDS.split())}){END})"
)
_NAME_PREFIX_PATTERN = rf"(?:\p{{Lu}}\. ?)*+(?:(?:{'|'.join(PARTICLES)}) )?"
_ANY_WORD, _TEXT_END = r"\p{L}++", r"\z"

# A capitalised word that could be a name.
NAME_WORD_PATTERN = rf"(?=\p{{Lu}}){_NON_NAME_LOOKAHEAD}(?:\p{{Lu}}')?\p{{Lu}}\p{{L}}++(?:-\p{{Lu}}\p{{L}}++)*+"


def person_pattern(given_names: Iterable[str]) -> str:
    """Build a regex that matches a full name of any number of words, including its titles."""
    first_word = f"{_NAME_PREFIX_PATTERN}{NAME_WORD_PATTERN}{END}"
    next_word = rf"(?: {_NAME_PREFIX_PATTERN}(?!\p{{Lu}}{{2}}){NAME_WORD_PATTERN}{END})"
    name_start = rf"(?:{_TITLE_PATTERN})++{first_word}|({'|'.join(given_names)})(?! \1{END}){next_word}"
    return rf"(?=\p{{Lu}}){START}(?:{name_start}){next_word}*+"


class CorpusNames:
    """A lookup table of the name words recognised anywhere in ``docs``; ``count`` is its size."""

    def __init__(self, docs: DataFrame, given_names: Iterable[str]) -> None:
        def extract_all(text: str, pattern: str) -> str:
            return f"regexp_extract_all({text}, {literal(pattern)}, 0)"

        full_names = select(
            docs, person=f"explode({extract_all('text', person_pattern(given_names))})"
        )
        tokenised_names = add_columns(
            full_names.distinct(),
            words=extract_all("person", START + NAME_WORD_PATTERN + END),
        )
        gender_predicates = {
            gender: f"person RLIKE {literal(START + '(?:' + '|'.join(titles.split()) + ')' + END)}"
            for gender, titles in TITLES.items()
        }
        name_words = select(
            select(
                tokenised_names,
                "person",
                "size(words) AS length",
                "posexplode(words) AS (place, word)",
            ),
            identity="lower(word)",
            gender=f"IF(place = 0 AND length > 1, {case_when(gender_predicates)}, NULL)",
        )
        unambiguous_gender = "IF(min(gender) = max(gender), min(gender), NULL)"
        names, metrics = materialize_with_metrics(
            aggregate(name_words, ["identity"], gender=unambiguous_gender), n="count(*)"
        )
        self.count = metrics["n"]

        corpus_words = select(docs, word=f"explode({extract_all('text', _ANY_WORD)})")
        lowercase_margin = "sum(IF(word = identity, 1, -1))"
        case_stats = aggregate(
            add_columns(corpus_words, identity="lower(word)"),
            ["identity"],
            lower_lead=lowercase_margin,
        )
        names_with_stats = names.join(case_stats, "identity", "left")
        self._table = select(
            names_with_stats, "identity", "gender", ordinary="(lower_lead > 0) IS TRUE"
        )

    def confirm(self, mentions: DataFrame) -> DataFrame:
        """Drop capitalised words that are not names from ``mentions``, and add ``gender`` if known.

        Each mention needs a ``row_key``, ``place`` (its position in that row), ``before`` (the text
        since the previous mention), ``kind`` and ``identity``.
        """
        name_lookup = settle(self._table)
        with_context = add_columns(
            mentions,
            titled=f"before RLIKE {literal(START + _TITLE_PATTERN + _NAME_PREFIX_PATTERN + _TEXT_END)}",
            adjoins=f"before RLIKE {literal('^ ' + _NAME_PREFIX_PATTERN + _TEXT_END)}",
        ).drop("before")
        if self.count <= MAX_BROADCAST_KEYS:
            joined = with_context.join(broadcast(name_lookup), "identity", "left")
        else:
            joined = salted_join(
                with_context, name_lookup, "identity", "row_key", "left"
            )
        candidates = joined.filter("kind <> 'name' OR ordinary IS NOT NULL").distinct()

        window_spec = "OVER (PARTITION BY row_key, kind ORDER BY place)"
        follows_name = f"adjoins AND lag(place) {window_spec} = place - 1"
        precedes_name = (
            f"lead(adjoins) {window_spec} AND lead(place) {window_spec} = place + 1"
        )
        flagged = add_columns(
            candidates, in_name=f"titled OR {follows_name} OR {precedes_name}"
        )
        confirmed = flagged.filter("kind <> 'name' OR NOT ordinary OR in_name")
        return confirmed.drop("titled", "adjoins", "ordinary", "in_name")
