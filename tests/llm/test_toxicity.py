"""Tests for fuzzy lexicon matching, context scoring and model training. Insults are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm.abuse import LexiconMatcher, Lexicon
from panelcast.llm.fuzzy_trie import FuzzyTrie, allowed_edits
from panelcast.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tests.llm.brute_force import edit_distance
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    generate_words,
)
from tests.support import make_df, values

INSULTS = ("zorblax", "quaggling", "vexnog", "yxxq")
LEXICON = Lexicon({"idiot": 1, "worthless": 2}, harmless=frozenset({"idiom"}))


def get_evidence_score(text: str) -> float:
    return LexiconMatcher(LEXICON).read(pa.array([text]))[0]["evidence"].as_py()


@given(
    st.lists(st.text("abc", min_size=1, max_size=10), max_size=8),
    st.text("abcd", max_size=11),
)
def test_fuzzy_trie_finds_all_terms_within_max_edit_distance(terms, word):
    max_edits = {term: allowed_edits(term) for term in terms}
    expected = [
        (n, term)
        for term in max_edits
        if (n := edit_distance(term, word)) <= max_edits[term]
    ]
    assert FuzzyTrie(max_edits).matches(word) == sorted(expected)


def test_suffix_after_stem_counts_as_one_edit():
    actual = map(
        FuzzyTrie({"zorb": 0}, stems=["zorb"]).matches,
        ("zorb", "zorbing", "zorp", "zor"),
    )
    assert list(actual) == [[(0, "zorb")], [(1, "")], [], []]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("what an IDIOT!", 1),
        ("what an 1d1ot", 1),
        ("what an idiiot", 0.6),
        ("what an id*ot", 0.6),
        ("so wurthles", 0.36),
        ("a nice idiom", 0),
        ("you idiot", 2),
        ('a sign reading "you idiot" hung there', 0.25),
        ('she said "idiot".', 0.125),
        ('"fine," idiot "fine"', 1),
        ("you a b c d e f g idiot", 1),
    ],
)
def test_matches_are_weighted_by_edit_distance_and_context(text, expected):
    assert get_evidence_score(text) == pytest.approx(expected)


def test_long_stems_match_fuzzily_unless_prefix_is_allowlisted():
    matcher = LexiconMatcher(Lexicon({}, frozenset({"zorbl"}), frozenset({"corble~"})))
    words = ("zorblings", "zurblings", "corblings", "corbles", "corbleness")
    assert list(map(matcher.edits, words)) == [1, 2, 2, None, None]


@given(
    st.lists(
        st.sampled_from(["idiot", "idiots", '"idiot', "you", "said", '"a', 'b"', "c"])
    )
)
def test_evidence_score_matches_brute_force(tokens):
    expected = 0.0
    for pos, token in enumerate(tokens):
        context = {n - pos: word for n, word in enumerate(tokens) if abs(n - pos) <= 6}
        cues = {
            offset: {"you": 1, "said": -1}.get(word, 0)
            for offset, word in context.items()
        }
        score = sum(cue * (7 - abs(offset)) / 6 for offset, cue in cues.items())
        quote_tokens = [
            word for offset, word in context.items() if offset <= 0 and '"' in word
        ]
        if quote_tokens and quote_tokens[-1] != 'b"' and 'b"' in tokens[pos : pos + 7]:
            score = min(score, 0) - 2
        weight = {"idiot": 1, "idiots": 0.6}.get(token.strip('"'), 0)
        expected += weight * 2 ** min(max(score, -3), 1)
    assert get_evidence_score(" ".join(tokens)) == pytest.approx(expected)


def test_context_window_does_not_cross_document_boundaries():
    result = LexiconMatcher(LEXICON).read(pa.array(['you "', "idiot", None, '" said']))
    assert result.field("evidence").to_pylist() == [0, 1, 0, 0]


def test_model_learns_terms_and_generalises_to_unseen_documents(spark):
    rng = random.Random(0)
    vocabulary = [*generate_words(rng, 300), "vexnod"]

    def generate_text(toxic: bool) -> str:
        words = rng.choices(vocabulary, k=40) + rng.choices(INSULTS, k=2 * toxic)
        return " ".join(rng.sample(words, len(words)))

    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(900)]
    texts = {doc_id: generate_text(toxic) for doc_id, toxic in labels}
    duplicate_ids = range(1000, 1030)
    texts |= dict.fromkeys(duplicate_ids, "zorblax zorblax bystander")
    texts |= {-1: "you zorblaks quagling, vexnnog", -2: 'the word "zorblax" is rude'}
    texts[-3] = "bystander"
    train_labels = [
        *labels[:600],
        *((doc_id, 1) for doc_id in duplicate_ids),
        (None, 1),
        (5, None),
        (0, 1),
    ]
    docs = make_documents_df(spark, texts)
    model = train_toxicity(docs, make_df(spark, "doc_id long, toxic int", train_labels))
    predictions = dict(
        values(score_toxicity(docs, model), "doc_id", "INT(score >= 0.5)")
    )
    assert set(model.lexicon.terms) == set(INSULTS)
    assert "vexnod" in model.lexicon.harmless
    assert [(doc_id, predictions[doc_id]) for doc_id, _ in labels[600:]] == labels[600:]
    assert (predictions[-1], predictions[-2], predictions[-3]) == (1, 0, 0)
    with pytest.raises(ValueError, match="max_entries"):
        train_toxicity(
            docs, make_df(spark, "doc_id long, toxic int", train_labels), max_entries=3
        )


def test_scores_edge_case_rows_without_shuffle(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "text " * 200_000 + "idiot")] * 2]
    docs = make_documents_df(spark, rows).selectExpr(
        "*", "'x' AS score", "'y' AS evidence", "1 AS other"
    )
    scored_df = score_toxicity(docs, ToxicityModel(LEXICON))
    expected = [(False, 1)] * len(EDGE_CASE_TEXTS) + [(True, 1)] * 2
    assert values(scored_df, "score >= 0.5", "other") == expected
    assert "Exchange" not in get_executed_plan(scored_df)


def test_model_trained_without_labels_contains_only_seed_terms(spark):
    empty_df = make_documents_df(spark, {})
    model = train_toxicity(
        empty_df, make_df(spark, "doc_id long, toxic int", []), ["Zorblax"]
    )
    assert model == ToxicityModel(Lexicon({"zorblax": 1}))
    assert score_toxicity(empty_df, model).collect() == []
