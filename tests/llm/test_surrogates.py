"""Tests for replacing PII with surrogates. All names, addresses and numbers are synthetic."""

import ipaddress
import random
import re
from collections import Counter

import pytest
import regex

from panelcast.llm.entities import GIVEN_NAMES
from panelcast.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_documents_df,
    get_executed_plan,
    generate_words,
)
from tests.support import make_df, values

TEXTS = {
    1: "Mail kim.42@mail.example.com, KIM.42@MAIL.EXAMPLE.COM or kim.43@mail.example.com.",
    2: "Call +1 (202) 555-0143 or 202.555.0143!",
    3: "Card 4000 0012 3456 7899, that is 4000001234567899; id 000-12-3456, from 192.0.2.17.",
    4: "Mary Quillfeather met Dr. John Thorpewick. Later Quillfeather thanked John.",
    5: "Анна Грибоедова и Иван Грибоедов; Μαρία Παπαδάκου.",
    6: "Version 1.2.3.4.5 of The Book costs 1234567, says Mark. 999.1.1.1 is no address.",
    7: "Again kim.42@mail.example.com and Ms Quillfeather",
}


@pytest.fixture(scope="module")
def rewritten(spark):
    return index_by_doc_id(
        replace_personal_data(make_documents_df(spark, TEXTS), "first key")
    )


def get_surrogates(row) -> list[str]:
    return [entity.surrogate for entity in row.entities]


def shape(text: str) -> str:
    return re.sub("[0-9]", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text)))


def test_preserves_formats_and_surrounding_text(rewritten):
    assert [shape(rewritten[n].text) for n in (1, 2)] == [
        shape(TEXTS[n]) for n in (1, 2)
    ]
    card, card_digits, ssn, ipv4 = get_surrogates(rewritten[3])
    assert (
        rewritten[3].text
        == f"Card {card}, that is {card_digits}; id {ssn}, from {ipv4}."
    )
    assert [entity.kind for entity in rewritten[3].entities] == [
        "card",
        "card",
        "ssn",
        "ipv4",
    ]
    assert (shape(card), shape(ssn)) == ("9999 9999 9999 9999", "999-99-9999")
    assert [0 < int(octet) < 255 for octet in ipv4.split(".")] == [True] * 4
    luhn_terms = (
        sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(card_digits[::-1])
    )
    assert card[0] == "4" and sum(luhn_terms) % 10 == 0


def test_replaces_all_pii_and_leaves_other_text_unchanged(rewritten):
    output_text = " ".join(row.text.lower() for row in rewritten.values())
    originals = (
        "kim.4 example 0143 7899 192.0.2.17 quillfeather thorpewick грибоедов παπαδάκου"
    )
    assert not [original for original in originals.split() if original in output_text]
    assert (rewritten[6].text, rewritten[6].entities) == (TEXTS[6], [])


def test_surrogates_are_consistent_across_formats_and_documents(rewritten):
    lower, upper, other = get_surrogates(rewritten[1])
    assert lower == upper.lower() != other
    international, national = (
        re.sub(r"\D", "", phone) for phone in get_surrogates(rewritten[2])
    )
    assert international == "1" + national
    assert (
        get_surrogates(rewritten[3])[0].replace(" ", "")
        == get_surrogates(rewritten[3])[1]
    )
    mary, surname, john, _, repeated_surname, repeated_john = get_surrogates(
        rewritten[4]
    )
    assert (surname, john) == (repeated_surname, repeated_john)
    assert get_surrogates(rewritten[7]) == [lower, surname]
    assert rewritten[4].text.startswith(f"{mary} {surname} met Dr. {john} ")


def test_name_surrogates_preserve_gender_and_script(rewritten):
    mary, _, john, *_ = get_surrogates(rewritten[4])
    anna, anna_surname, ivan, ivan_surname, maria, maria_surname = get_surrogates(
        rewritten[5]
    )
    for name, group in zip((mary, john, anna, ivan, maria), GIVEN_NAMES):
        assert name in GIVEN_NAMES[group].split()
        assert name not in ("Mary", "John", "Анна", "Иван", "Μαρία")
    assert regex.fullmatch(
        r"\p{Cyrillic}{7}ова \p{Cyrillic}{7}ов", f"{anna_surname} {ivan_surname}"
    )
    assert regex.fullmatch(r"\p{Greek}{7}ου", maria_surname) and maria_surname.istitle()


def test_edge_case_rows_preserve_columns_and_surrogates_depend_on_key(spark, rewritten):
    long_prefix = "word " * 100_000 + "x" * 100_000 + " "
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, long_prefix + TEXTS[1])] * 2,
        (0, TEXTS[1]),
    ]
    docs = make_documents_df(spark, rows).selectExpr(
        "*", "1 AS entities", "2 AS row_key", "3 AS doc"
    )
    result_df = replace_personal_data(docs, "second key")
    assert (
        values(result_df.where("size(entities) = 0"), "text", order_by="doc_id")
        == EDGE_CASE_TEXTS
    )
    first, second, (short_text, *_) = values(
        result_df.where("size(entities) = 3"),
        "text",
        "row_key",
        "doc",
        order_by="doc_id",
    )
    assert first == second == (long_prefix + short_text, 2, 3)
    assert short_text not in (TEXTS[1], rewritten[1].text)
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(result_df))


def test_surrogates_stay_unique_when_format_is_exhausted(spark):
    names = [
        ("name", consonant + vowel) for consonant in "bcdfghjklm" for vowel in "aeiou"
    ]
    mapping_df = assign_surrogates(
        make_df(spark, "kind string, identity string", names), "key"
    )
    surrogates = dict(values(mapping_df, "identity", "surrogate"))
    assert len(set(surrogates.values()) - set(surrogates)) == len(names)
    assert {len(surrogate) for surrogate in surrogates.values()} == {2, 3}


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(make_documents_df(spark, {}), "key").collect() == []


LONG_FORMS = [
    "Mrs Zelda Fitzwarren wrote; Fitzwarren signed.",
    "John Quillon Abernathy met John F. Kestrel and Dr. J. R. van der Heyden.",
    "Mr Smithers Mrs. Jonquil",
    "Pay DE89 3704 0044 0532 0130 00 or DE89370400440532013000 or GB82 WEST 1234 5698 7654 32 SOON",
    "From 2001:db8::8a2e:7334 and 2001:DB8::8A2E:7334 and 2001:db8:0:1:2:3:4:5.",
    "Mark the Date. At 2024:10:11 use std::add in Room AB12 2020.",
]


@pytest.fixture(scope="module")
def long_forms(spark):
    docs = make_documents_df(spark, dict(enumerate(LONG_FORMS)))
    return [
        row.text
        for row in replace_personal_data(docs, "key").orderBy("doc_id").collect()
    ]


def test_replaces_multi_word_names(long_forms):
    names = "Zelda|Fitzwarren|John|Quillon|Abernathy|Kestrel|Heyden|Smithers|Jonquil"
    assert not re.search(names, " ".join(long_forms))
    assert re.fullmatch(r"Mrs \w+ (\w+) wrote; \1 signed\.", long_forms[0])
    pattern = r"(\w+) \w+ \w+ met \1 F\. \w+ and Dr\. J\. R\. van der \w+\."
    assert re.fullmatch(pattern, long_forms[1])
    assert re.fullmatch(r"Mr \w+ Mrs\. \w+", long_forms[2])


def test_iban_surrogates_preserve_country_grouping_and_checksum_validity(long_forms):
    pattern = r"Pay (DE\d\d(?: \d{4}){4} \d\d) or (DE\d{20}) or (GB\d\d [A-Z]{4} [\d ]{17}) SOON"
    ibans = re.fullmatch(pattern, long_forms[3]).groups()
    grouped, compact, other = (iban.replace(" ", "") for iban in ibans)
    assert grouped == compact and compact not in LONG_FORMS[3]
    for iban in (compact, other):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_ipv6_surrogates_are_valid_and_preserve_case(long_forms):
    lower, upper, other = re.fullmatch(
        r"From (.+) and (.+) and (.+)\.", long_forms[4]
    ).groups()
    assert upper == lower.upper() and "2001:db8" not in long_forms[4].lower()
    assert ipaddress.IPv6Address(lower) != ipaddress.IPv6Address(other)


def test_ignores_text_that_only_resembles_pii(long_forms):
    assert long_forms[5] == LONG_FORMS[5]


NAMES = [
    "Mr Jarlath Brown and Mrs Zelda Fitzwarren own a brown, brown, brown, brown dog.",
    "Jarlath Brown left. Brown is a colour. Fitzwarren stayed.",
    "JOHN SMITH wrote; John Smith too",
    "Mark The Spot. The end, at 1700000000000000.",
    "Margaret Thompson met Maria Quilla Ostrava Pellam Yarrow Vexley.",
]


def test_replaces_detected_names_across_documents_and_preserves_common_words(spark):
    docs = make_documents_df(spark, dict(enumerate(NAMES)))
    texts = values(replace_personal_data(docs, "key"), "text", order_by="doc_id")
    pattern = (
        r"Mr (\w+bert \w+) and Mrs \w+ina (\w+) own a brown, brown, brown, brown dog\."
    )
    full_name, surname = re.fullmatch(pattern, texts[0]).groups()
    assert texts[1] == f"{full_name} left. Brown is a colour. {surname} stayed."
    uppercase, titlecase = re.fullmatch("(.+) wrote; (.+) too", texts[2]).groups()
    assert uppercase == titlecase.upper() and not re.search(
        "Brown|John|Smith", full_name + titlecase
    )
    assert texts[3] == NAMES[3]
    assert set(texts[4].split()) & set(NAMES[4].split()) <= {"met", "Margaret", "Maria"}
    assert [new == old for new, old in zip(texts[4].split(), NAMES[4].split())].count(
        True
    ) == 1


def mark_name_words(texts: list[list[str]]) -> list[list[bool]]:
    """Flag name tokens. Supports only plain words, the title Mr and the given name John."""
    known_names = set()
    counts = Counter(word for words in texts for word in words)
    for words in texts:
        tags = (
            {"Mr": "t", "John": "g", "The": "x"}.get(w, "xn"[w.istitle()])
            for w in words
        )
        for match in re.finditer("t+([gn]+)|(gn[gn]*)", "".join(tags)):
            known_names.update(words[slice(*match.span(match.lastindex))])

    def is_name(prev_word: str, word: str, next_word: str) -> bool:
        has_name_context = (
            prev_word == "Mr" or prev_word in known_names or next_word in known_names
        )
        return word in known_names and (
            counts[word.lower()] <= counts[word] or has_name_context
        )

    return [
        list(map(is_name, ["", *words], words, [*words[1:], ""])) for words in texts
    ]


def test_name_replacement_matches_brute_force_including_large_document(spark):
    rng = random.Random(0)
    rare, common = (
        [f"q{word}" for word in generate_words(rng, count)] for count in (150, 30)
    )
    vocabulary = [
        *map(str.title, rare + common),
        *common * 9,
        *["Mr", "John", "The"] * 4,
    ]
    texts = [rng.choices(vocabulary, k=30) for _ in range(60)]
    names = [f"Z{word}" for word in generate_words(rng, 4_000)]
    texts.append(
        [word for _ in range(45_000) for word in ("Mr", *rng.sample(names, 2), "and")]
    )
    docs = make_documents_df(
        spark, {doc_id: " ".join(words) for doc_id, words in enumerate(texts)}
    )
    actual = values(replace_personal_data(docs, "key"), "text", order_by="doc_id")

    pairs_by_doc = [
        list(zip(old, new.split(), strict=True)) for old, new in zip(texts, actual)
    ]
    assert [
        [old != new for old, new in pairs] for pairs in pairs_by_doc
    ] == mark_name_words(texts)
    replacements = {
        (old, new) for pairs in pairs_by_doc for old, new in pairs if old != new
    }
    assert (
        len(replacements)
        == len(dict(replacements))
        == len({new for _, new in replacements})
    )
