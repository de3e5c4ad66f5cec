"""Pseudonymise personal data (PII) with keyed surrogates, using only built-in Spark functions.

Each entity maps to the same surrogate across the corpus, so references to people and accounts stay
consistent. Different entities never share a surrogate.
"""

from __future__ import annotations

import hmac
import itertools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelcast.functions.expressions import literal, literals, is_in
from panelcast.llm import entities
from panelcast.llm.frames import salted_join, settle
from panelcast.llm.names import NAME_WORD_PATTERN, CorpusNames
from panelcast.operators.relational import add_columns, aggregate, select, union_all

# After this many consecutive collisions, treat the format as exhausted and add a character.
ATTEMPTS_PER_LENGTH = 6

_ENTITY_COLUMNS = ("kind", "identity", "gender")
_ROW_KEY = "unhex(sha2(concat_ws(':', coalesce(STRING(doc_id), ''), text), 256))"


def _hmac_sha256(key: str, message: str) -> str:
    return hmac.new(key.encode(), message.encode(), "sha256").hexdigest()


def _build_given_name_mapping(
    key: str, given_names: Mapping[tuple[str, str], str]
) -> dict[str, str]:
    """Build a one-to-one mapping from each name to the next in its list, ordered by HMAC."""
    mapping: dict[str, str] = {}
    for group, names in given_names.items():
        cycle = sorted(
            set(names.lower().split()) - set(mapping),
            key=lambda name: _hmac_sha256(key, name),
        )
        if len(cycle) < 2:
            raise ValueError(
                f"the list {group} needs at least two given names of its own"
            )
        mapping.update(zip(cycle, cycle[1:] + cycle[:1]))
    return mapping


def assign_surrogates(
    mentions: DataFrame,
    key: str,
    given_names: Mapping[tuple[str, str], str] = entities.GIVEN_NAMES,
) -> DataFrame:
    """Assign a unique ``surrogate`` to each ``(kind, identity)`` in ``mentions``.

    If ``mentions`` has a ``gender`` column, it must be the same in all rows of an identity.

    A candidate is rejected if it is a real value in the corpus or is already assigned. If several
    entities collide on a candidate, the smallest identity keeps it and the others retry. Each
    attempt scans ``mentions`` and writes one checkpoint.
    """
    name_map = _build_given_name_mapping(key, given_names)
    mapped_name = f"map({literals(itertools.chain(*name_map.items()))})[identity]"
    # Reserved values have a null identity, so they rank ahead of all candidates.
    is_first = "row_number() OVER (PARTITION BY kind, surrogate ORDER BY identity NULLS FIRST) = 1"
    is_accepted = f"{is_in('identity', name_map)} OR {is_first} AND NOT {is_in('surrogate', name_map)}"

    gender = "gender" if "gender" in mentions.columns else "STRING(NULL)"
    pending = select(mentions, "kind", "identity", gender=gender).distinct()
    assigned = []
    reserved = [select(pending, "kind", surrogate="identity")]
    for attempt in itertools.count():
        inner, outer = (
            literal(_hmac_sha256(key, f"{part}:{attempt}"))
            for part in ("inner", "outer")
        )
        seed = (
            f"sha2({outer} || sha2(concat_ws(':', {inner}, kind, identity), 256), 256)"
        )
        generated = entities.invent(
            *_ENTITY_COLUMNS, "seed", attempt // ATTEMPTS_PER_LENGTH
        )
        candidate = f"coalesce({mapped_name}, {generated})"
        candidates = select(
            add_columns(pending, seed=seed), *_ENTITY_COLUMNS, surrogate=candidate
        )
        flagged = add_columns(union_all([candidates, *reserved]), won=is_accepted)
        results = settle(flagged.filter("identity IS NOT NULL"))
        assigned.append(results.filter("won").drop("won", "gender"))
        reserved.append(assigned[-1].drop("identity"))
        pending = results.filter("NOT won")
        if not pending.count():
            return union_all(assigned)


def replace_personal_data(
    docs: DataFrame,
    key: str,
    given_names: Mapping[tuple[str, str], str] = entities.GIVEN_NAMES,
) -> DataFrame:
    """Pseudonymise ``text`` and add ``entities``, each mention's ``(kind, surrogate)`` in order.

    Names, e-mail and IP addresses, IBANs, and phone, card and social security numbers are replaced.
    A name that is recognised anywhere is replaced everywhere; see :mod:`~panelcast.llm.names`.
    ``given_names`` holds space-separated names per script and gender. The result is deterministic
    for a given ``key`` and corpus. Anyone with the key or the query plans can test guesses about
    the original values, so keep both private.

    Texts are processed in full, in linear time; null texts and texts without personal data are
    unchanged. All rows are returned, including duplicates and those with a null ``doc_id``. Other
    columns pass through, but an existing ``entities`` column is overwritten.
    """
    if not key:
        raise ValueError("the surrogate key must not be empty")
    names = CorpusNames(docs, " ".join(given_names.values()).split())
    pattern = entities.mention_pattern(*[NAME_WORD_PATTERN] * bool(names.count))
    matches = f"regexp_extract_all(text, {pattern}, 0)"
    gaps = f"split(text, {pattern})"
    mentions = _explode_mentions(docs, matches, gaps if names.count else "array('')")
    mentions = settle(
        names.confirm(mentions) if names.count else mentions.drop("before")
    )

    join_key = "struct(kind, identity)"
    surrogates = select(
        assign_surrogates(mentions, key, given_names), "surrogate", entity=join_key
    )
    replaced = salted_join(
        add_columns(mentions, entity=join_key), surrogates, "entity", "row_key"
    )
    formatted = entities.spell_like("kind", "mention", "identity", "surrogate")
    sorted_entities = (
        f"sort_array(collect_set(struct(place, kind, {formatted} AS surrogate)))"
    )
    entities_by_row = aggregate(replaced, ["row_key"], entities=sorted_entities)

    keyed_docs = select(docs.drop("entities"), doc="struct(*)", row_key=_ROW_KEY)
    joined = select(
        keyed_docs.join(entities_by_row, "row_key", "left"), "doc.*", "entities"
    )
    padding = "array_repeat(STRING(NULL), e.place - coalesce(get(entities, n - 1).place, -1) - 1)"
    by_position = (
        f"flatten(transform(entities, (e, n) -> array_append({padding}, e.surrogate)))"
    )
    replacements = (
        f"zip_with({matches}, {by_position}, (old, new) -> coalesce(new, old))"
    )
    parts = f"zip_with({gaps}, {replacements}, (kept, mention) -> concat_ws('', kept, mention))"
    entity_list = "transform(entities, e -> struct(e.kind, e.surrogate))"
    return joined.withColumns(
        {
            "text": expr(f"IF(entities IS NULL, text, array_join({parts}, ''))"),
            "entities": expr(f"coalesce({entity_list}, array())"),
        }
    )


def _explode_mentions(docs: DataFrame, matches: str, gaps: str) -> DataFrame:
    """Explode ``matches`` into one row per mention, with the preceding text in ``before``."""
    extracted = select(docs, row_key=_ROW_KEY, found=matches, between=gaps)
    # An outer explode stops Spark from re-evaluating the regex in a filter for empty arrays.
    exploded = select(
        extracted, "row_key", "posexplode_outer(arrays_zip(found, `between`))"
    )
    mentions = select(
        exploded, "row_key", place="pos", mention="col.found", before="col.between"
    )
    typed = add_columns(
        mentions.filter("mention IS NOT NULL"), kind=entities.kind_of("mention")
    )
    return add_columns(typed, identity=entities.identity_of("kind", "mention"))
