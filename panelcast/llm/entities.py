"""Detect and normalize PII entities, and generate and format their surrogates.

Every function returns SQL. A *mention* is an entity as it appears in a text. Its *identity* is
normalized for case and punctuation, so different spellings of one entity get the same surrogate.
"""

from __future__ import annotations

from collections.abc import Iterable

from panelcast.functions.expressions import case_when, literal, is_in
from panelcast.llm.frames import let

# Common given names by script and gender. A name is replaced by another from the same list.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amanda Amy Angela Anna Barbara Betty Camille Carmen Catherine Charlotte Claire "
        "Deborah Dorothy Elena Elizabeth Emily Emma Hannah Helen Isabel Jane Jennifer Jessica "
        "Julia Karen Laura Linda Lisa Lucia Margaret Maria Marie Mary Michelle Nancy Olivia "
        "Patricia Rachel Rebecca Sandra Sarah Sofia Sophie Stephanie Susan Ursula"
    ),
    ("latin", "male"): (
        "Andrew Anthony Antonio Bob Brian Carlos Charles Christopher Daniel David Donald Edward "
        "George Hans Henry Jacques James Jason Javier John Joseph Joshua Juan Kenneth Kevin Klaus "
        "Louis Lukas Mark Matthew Michael Miguel Paul Peter Pierre Richard Robert Ronald Stephen "
        "Steven Thomas Timothy William Wolfgang"
    ),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    (
        "greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος",
}

# Typical given-name suffixes by script and gender, used to build surrogates for unlisted names.
GIVEN_ENDINGS = {
    "Latin": {"female": "ina", "male": "bert"},
    "Cyrillic": {"female": "ина", "male": "ей"},
    "Greek": {"female": "ία", "male": "ος"},
}

# Surname suffixes that indicate gender and are therefore preserved.
GENDERED_ENDINGS = "ová ska ski ев ева ин ина ов ова ская ский ας ης ος ου"

# (pattern, alphabet) pairs: a character matching the pattern is replaced by one from the alphabet.
ALPHABETS = (
    ("[0-9]", "0123456789"),
    ("[aeiouyà-æè-ïò-öø-ý]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    ("[αεηιουωάέήίόύώ]", "αεηιο"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстх"),
    (r"\p{IsGreek}", "βγδθκλμνπρτφχ"),
    (r"\p{IsArabic}", "بتجحدرسعفقكلمن"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵周吴明华文平安"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)
_HEX_ALPHABET = (("[0-9a-f]", "0123456789abcdef"),)

_HEXTET = "(?::[0-9A-Fa-f]{1,4})"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
STRUCTURED_KINDS = {
    "email": (
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
    ),
    "iban": (
        "[A-Z]{2}[0-9]{2}(?=(?: ?[A-Z0-9]){11})"
        "(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?![A-Z]{4})[A-Z0-9]{4}){1,6}(?: [0-9]{1,3})?)"
    ),
    # Only public addresses, in 2000::/3, can identify a person.
    "ipv6": f"[23][0-9A-Fa-f]{{3}}(?:{_HEXTET}{{7}}|{_HEXTET}{{0,5}}:{_HEXTET}{{1,6}})",
    "ipv4": rf"(?<![0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.[0-9])",
    # A number without separators must start with a card issuer digit, which excludes timestamps.
    "card": "[2-6][0-9]{14,18}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
    "ssn": "[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "phone": (
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[0-9](?:[ .-]?[0-9]){9,13}"
    ),
}
_NUMBER_KINDS = ("card", "ssn", "phone")
_NATIONAL_DIGITS = 10

# Word boundaries.
START = r"(?<![\p{L}\p{N}])"
END = r"(?![\p{L}\p{N}])"


def mention_pattern(*extra_patterns: str) -> str:
    """Build a regex literal for all structured mentions and words matching ``extra_patterns``."""
    email, iban, *numeric_patterns = STRUCTURED_KINDS.values()
    patterns = [
        email,
        iban,
        f"(?=[0-9+(])(?:{'|'.join(numeric_patterns)})",
        *extra_patterns,
    ]
    return literal(f"{START}(?:{'|'.join(patterns)}){END}")


def kind_of(mention: str) -> str:
    """Classify a mention as one of ``STRUCTURED_KINDS``, falling back to ``name``."""
    anchored = {
        kind: literal(f"^(?:{pattern})$") for kind, pattern in STRUCTURED_KINDS.items()
    }
    return case_when(
        {kind: f"{mention} RLIKE {regex}" for kind, regex in anchored.items()}, "name"
    )


def identity_of(kind: str, mention: str) -> str:
    """Normalize a mention to its identity. Country codes are dropped from phone numbers."""
    digits = f"regexp_replace({mention}, '[^0-9]', '')"
    return f"""CASE WHEN {kind} = 'phone' THEN right({digits}, {_NATIONAL_DIGITS})
        WHEN {kind} = 'iban' THEN replace({mention}, ' ', '')
        WHEN {is_in(kind, _NUMBER_KINDS)} THEN {digits} ELSE lower({mention}) END"""


def invent(kind: str, identity: str, gender: str, seed: str, pad_length: int) -> str:
    """Generate a format-preserving surrogate from ``seed``, ``pad_length`` characters longer.

    Emails keep their top-level domain. Cards keep their first digit and IBANs their country code,
    both with valid check digits. Surnames keep their script, vowel pattern and any gendered suffix.
    A given name whose ``gender`` is known gets a suffix for that gender.
    """

    def scramble(
        template: str, alphabets: Iterable[tuple[str, str]] = ALPHABETS
    ) -> str:
        branches = " ".join(
            f"WHEN c RLIKE {literal(pattern)} "
            f"THEN substr({literal(letters)}, pmod(xxhash64({seed}, i), {len(letters)}) + 1, 1)"
            for pattern, letters in alphabets
        )
        return _map_characters(template, f"CASE {branches} ELSE c END")

    def scramble_stem(suffix_pattern: str) -> str:
        pattern = literal(f"^(.+?)({suffix_pattern})$")
        stem, suffix = (
            f"regexp_extract({identity}, {pattern}, {group})" for group in (1, 2)
        )
        return f"{scramble(f'{pad_letters} || {stem}')} || {suffix}"

    pad_letters = literal(("ba" * pad_length)[:pad_length])
    pad_digits = literal("0" * pad_length)
    octets = ", ".join(
        f"STRING(pmod(xxhash64({seed}, {index}), {max_value}) + 1)"
        for index, max_value in enumerate((223, 254, 254, 254))
    )
    account = (
        f"left({identity}, 1) || {scramble(f'substr({identity}, 3) || {pad_digits}')}"
    )
    country = f"left({identity}, 2)"
    bban = f"upper({scramble(f'substr({identity}, 5) || {pad_digits}')})"
    iban = f"{country} || {_iban_check_digits(country, 'domestic')} || domestic"
    ipv6_suffix = scramble(f"substr({identity}, 2) || {pad_digits}", _HEX_ALPHABET)
    suffix_branches = " ".join(
        f"WHEN {gender} = '{suffix_gender}' AND {identity} RLIKE {_script_pattern(script)} THEN '{suffix}'"
        for script, suffixes in GIVEN_ENDINGS.items()
        for suffix_gender, suffix in suffixes.items()
    )
    stem = scramble(
        f"{pad_letters} || left({identity}, greatest(length({identity}) - 3, 3))"
    )
    surname = scramble_stem("|".join([*GENDERED_ENDINGS.split(), ""]))
    return f"""CASE {kind}
        WHEN 'iban' THEN {let("domestic", bban, iban)}
        WHEN 'ipv6' THEN left({identity}, 1) || {ipv6_suffix}
        WHEN 'email' THEN {scramble_stem("[.][^.]+")}
        WHEN 'name' THEN coalesce(concat({stem}, CASE {suffix_branches} END), {surname})
        WHEN 'ipv4' THEN concat_ws('.', {octets}) || {scramble(pad_digits)}
        WHEN 'card' THEN {let("account", account, f"account || {_luhn_digit('account')}")}
        ELSE {scramble(f"{identity} || {pad_digits}")} END"""


def spell_like(kind: str, mention: str, identity: str, surrogate: str) -> str:
    """Format ``surrogate`` to match the case and punctuation of ``mention``."""
    position = f"length({identity}) - regexp_count(substr({mention}, i + 2), '[0-9]')"
    digit = (
        f"IF(c RLIKE '[0-9]' AND {position} > 0, substr({surrogate}, {position}, 1), c)"
    )
    number = f"{_map_characters(mention, digit)} || substr({surrogate}, length({identity}) + 1)"
    return f"""CASE WHEN {is_in(kind, _NUMBER_KINDS)} THEN {number}
        WHEN {kind} = 'iban' AND contains({mention}, ' ')
            THEN trim(regexp_replace({surrogate}, '(....)', '$1 '))
        WHEN {mention} = upper({mention}) THEN upper({surrogate})
        WHEN {kind} = 'name' THEN replace(initcap(replace({surrogate}, '-', '- ')), ' ', '')
        WHEN {mention} <> lower({mention}) THEN initcap({surrogate}) ELSE {surrogate} END"""


def _script_pattern(script: str) -> str:
    return literal(rf"^\p{{Is{script}}}")


def _map_characters(text: str, expression: str) -> str:
    """Replace each character ``c`` of ``text``, at index ``i``, with ``expression``."""
    return f"array_join(transform(split({text}, ''), (c, i) -> {expression}), '')"


def _iban_check_digits(country: str, bban: str) -> str:
    step = "(rest, d) -> (rest * IF(d > '9', 100, 10) + INT(conv(d, 36, 10))) % 97"
    remainder = f"aggregate(split({bban} || {country} || '00', ''), 0, {step})"
    return f"lpad(STRING(98 - {remainder}), 2, '0')"


def _luhn_digit(digits: str) -> str:
    doubled = "INT(d) * 2 - IF(INT(d) > 4, 9, 0)"
    terms = f"transform(split(reverse({digits}), ''), (d, k) -> IF(k % 2 = 0, {doubled}, INT(d)))"
    return f"STRING(pmod(-aggregate({terms}, 0, (total, term) -> total + term), 10))"
