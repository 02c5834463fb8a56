"""PII detection rules, candidate span generation, and features for classifying the candidates.

Every pattern runs in linear time, even on text with long runs of letters or digits.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

PII_KINDS = tuple(
    "email ip card phone national_id iban birth_date secret name address".split()
)
CONTEXT_CHARS = 32


class Span(NamedTuple):
    """A text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class PatternMatcher(NamedTuple):
    """A regex ``pattern`` with a cheap ``trigger`` prefilter that every matching text passes."""

    kind: str
    trigger: str
    pattern: str
    accepts: Callable[[str], bool] = bool


def extract_digits(text: str) -> str:
    return regex.sub(r"[^0-9]+", "", text)


def luhn_remainder(digits: str) -> int:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(text: str) -> int:
    compact = regex.sub(r"[^0-9A-Z]+", "", text)[:34]
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4]) or 0) % 97
    )


def _is_ip(text: str) -> bool:
    return all(
        (len(octet := x.lstrip("0")), octet) <= (3, "255") for x in text.split(".")
    )


def _is_card(text: str) -> bool:
    return (
        16 <= len(digits := extract_digits(text)) <= 19 and luhn_remainder(digits) == 0
    )


def _is_phone(text: str) -> bool:
    return 8 <= len(extract_digits(text)) <= 15


# Formats treated as PII regardless of context.
RULES = (
    PatternMatcher(
        "email", "@", r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    PatternMatcher(
        "ip", r"[0-9]\.[0-9]+\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip
    ),
    PatternMatcher(
        "card", r"(?:[0-9][ -]?){16}", r"[0-9]++(?:[ -][0-9]++)*+", _is_card
    ),
    PatternMatcher("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)

_AT = r"(?: ?[\[({<] ?at ?[\])}>] ?| @ | at )"
_DOT = r"(?: ?[\[({<] ?dot ?[\])}>] ?| dot )"
_DOMAIN_LABEL = r"[\w-]{1,63}+"
_DATE = r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|(?:[0-9]{1,2}[./-]){2}[0-9]{4})"
_OPENS = r"(?<![\w+.-])"
_CLOSES = r"(?![\w]|[.-][0-9])"
# Titles and other words that precede a person's name but are not part of it.
_NAME_CUES = (
    "mr mrs ms mx dr dear name signed patient herr frau mme nom sr sra nombre".split()
)
_UPPER = "[A-ZÀ-ÖØ-Þ]"
_LOWER = "[a-zß-öø-ÿ]"
_PROPER_NOUN = rf"{_UPPER}{_LOWER}{{1,30}}+(?:-?{_UPPER}{_LOWER}{{1,30}}+)?+"
_HOUSE_NUMBER = r"[0-9]{1,5}+[a-z]?+"
_PARTICLE = r"(?: de la| de[ls]?| du)?"

# High-recall patterns. Their matches include many false positives and may overlap.
CANDIDATE_GENERATORS = (
    PatternMatcher(
        "email",
        rf"(?i){_DOT}| @ |[\[({{<] ?at ?[\])}}>]",
        rf"(?i){_OPENS}[\w.+-]{{1,64}}+(?:{_AT}|@){_DOMAIN_LABEL}(?:(?:{_DOT}|\.){_DOMAIN_LABEL}){{1,4}}",
    ),
    PatternMatcher(
        "ip",
        r":[0-9A-Fa-f]*:",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
    ),
    PatternMatcher(
        "card",
        r"(?:[0-9][ .-]?){13}",
        rf"{_OPENS}[0-9](?:[ .-]?[0-9]){{12,18}}{_CLOSES}",
    ),
    PatternMatcher(
        "phone",
        r"(?:[0-9][ ()./-]{0,2}){7}",
        rf"{_OPENS}[+(]?[0-9](?:[ ()./-]{{0,2}}[0-9]){{6,14}}{_CLOSES}",
    ),
    PatternMatcher(
        "national_id",
        r"[0-9]{4}",
        rf"{_OPENS}[0-9]{{3}}([ -]?)[0-9]{{2}}\1[0-9]{{4}}{_CLOSES}",
    ),
    PatternMatcher(
        "iban",
        r"[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
    PatternMatcher(
        "birth_date", r"[0-9][./-][0-9]+[./-][0-9]", _OPENS + _DATE + _CLOSES
    ),
    PatternMatcher(
        "secret",
        r"[0-9][\w+/-]{7}|[\w+/-]{7}[0-9]|[A-Z]{16}",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]{0,200}+[0-9]|AKIA)[A-Za-z0-9_+/-]{16,200}+(?![\w+/-])",
    ),
    PatternMatcher(
        "secret",
        r"(?i)(?:password|passwd|pwd|secret|token|key)[\"']? ?[=:]",
        r"(?i)(?:password|passwd|pwd|secret|token|key)[\"']? ?[=:] ?[\"']?\K[^\s\"',;]{6,200}+",
    ),
    PatternMatcher(
        "name",
        f"{_LOWER} {_UPPER}{_LOWER}",
        rf"(?<![\w-])(?!(?i:{'|'.join(_NAME_CUES)}) ){_PROPER_NOUN}(?: {_PROPER_NOUN}){{1,2}}\b",
    ),
    PatternMatcher(
        "address",
        f"[0-9][a-z]?,? (?:{_UPPER}|rue|avenue|boulevard)",
        rf"{_OPENS}{_HOUSE_NUMBER},?(?: (?:rue|avenue|boulevard){_PARTICLE})?"
        rf"(?: {_PROPER_NOUN}){{1,4}}\b",
    ),
    PatternMatcher(
        "address",
        f"{_LOWER}[.,]? [0-9]",
        rf"{_OPENS}(?:(?:Calle|Avenida|Plaza){_PARTICLE} (?:{_PROPER_NOUN} )?)?{_PROPER_NOUN}[.,]? "
        rf"{_HOUSE_NUMBER}{_CLOSES}",
    ),
)

# Context keywords for each PII kind, in English, German, French and Spanish.
CUES = {
    "email": "email mail e-mail contact write kontakt courriel correo".split(),
    "ip": "ip ipv6 address client host login from".split(),
    "card": "card visa amex mastercard credit karte carte tarjeta".split(),
    "phone": "phone tel call mobile cell fax telefon handy téléphone teléfono móvil".split(),
    "national_id": "ssn social security taxpayer tin".split(),
    "iban": "iban account bank konto compte cuenta".split(),
    "birth_date": "born birth birthday dob geboren naissance nacimiento".split(),
    "secret": "password passwd pwd secret token key bearer passwort contraseña".split(),
    "name": _NAME_CUES,
    "address": "address lives deliver ship adresse wohnt habite dirección vive".split(),
}
# Context keywords that indicate a number or code is not PII.
NON_PII_CUES = (
    "order invoice isbn sku serial version build commit checksum sha hash total price ref item "
    "published updated page part tracking"
).split()
_LETTERS_RE = regex.compile(r"\p{L}+")
_KEY_PREFIX_RE = regex.compile(r"AKIA|gh[pos]_|sk[-_]|xox[bp]-|AIza")
_PHONE_RE = regex.compile(
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d.*"
)
_DATE_RE = regex.compile(_DATE)
_BRACKETED_SEPARATOR_RE = regex.compile(r"(?i)[\[({<] ?(?:at|dot) ?[\])}>]")
# Street types and suffixes, in the same four languages.
_STREET_RE = regex.compile(
    r"(?i)\b(?:street|road|rd|avenue|ave|lane|drive|boulevard|blvd|rue|calle|avenida|plaza)\b"
    r"| st$|\B(?:straße|strasse|str\.|weg|platz|allee) "
)
_COMMON_DOMAIN_RE = regex.compile(r"(?i)\b(?:com|org|net|edu|gov|io|de|fr|es|uk)$")


def find(
    texts: pa.Array, matchers: Sequence[PatternMatcher]
) -> Iterator[tuple[int, str, Span]]:
    """Yield (row index, text, span) for every accepted match, in matcher order."""
    for kind, prefilter, pattern, is_valid in matchers:
        may_match = pc.match_substring_regex(texts, prefilter).to_numpy(
            zero_copy_only=False
        )
        find_matches = regex.compile(pattern).finditer
        for row_idx in np.flatnonzero(may_match).tolist():
            text = texts[row_idx].as_py()
            yield from (
                (row_idx, text, Span(kind, *m.span()))
                for m in find_matches(text)
                if is_valid(m[0])
            )


def _score_cue_proximity(words: Sequence[str], cues: Sequence[str]) -> float:
    return next(
        (1 / distance for distance, word in enumerate(words, start=1) if word in cues),
        0.0,
    )


def features(text: str, span: Span) -> list[float]:
    """Build a numeric feature vector from a candidate's kind, format and context."""
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start].lower()
    after = text[span.end : span.end + CONTEXT_CHARS].lower()
    words_before = _LETTERS_RE.findall(before)[::-1]
    words_after = _LETTERS_RE.findall(after)
    digits = extract_digits(value)
    tokens = regex.findall(r"\w+", value) or [""]
    return [
        *(span.kind == kind for kind in PII_KINDS),
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        len(tokens),
        len(tokens[0]),
        len(tokens[-1]),
        max(map(len, tokens)),
        *(
            value.count(separator)
            for separator in (" ", ".", "-", "/", "@", "::", " dot ")
        ),
        value.startswith("0"),
        value.rstrip(".!?").isalpha(),
        span.kind == "card" and value[0] in "3456" and luhn_remainder(digits) == 0,
        span.kind == "iban" and iban_remainder(value) == 1,
        bool(_KEY_PREFIX_RE.match(value)),
        bool(_PHONE_RE.fullmatch(value)),
        bool(_DATE_RE.match(value)),
        bool(_BRACKETED_SEPARATOR_RE.search(value)),
        bool(_COMMON_DOMAIN_RE.search(value)),
        bool(_STREET_RE.search(value)),
        _score_cue_proximity(words_before, CUES[span.kind]),
        _score_cue_proximity(words_after, CUES[span.kind]),
        _score_cue_proximity(words_before, NON_PII_CUES),
        before.rstrip(" \"'").endswith(("=", ":")),
        before.rstrip().endswith(("$", "€", "£", "#")),
    ]
