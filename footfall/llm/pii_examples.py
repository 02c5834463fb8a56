"""Generate labelled PII examples by inserting synthetic values into text from an unlabelled corpus.

All values are randomly generated, not taken from real people.
"""

import random
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from footfall.llm.pii_candidates import (
    CUES,
    NON_PII_CUES,
    Span,
    extract_digits,
    iban_remainder,
    luhn_remainder,
)

# Each wildcard in a template is replaced with one random character from its alphabet.
_WILDCARDS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "&": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
# Templates that count as PII even without a context cue.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~~~~~ [at] ~~~~~~ [dot] com",
        "~~~.~~~~~~(at)~~~~~.org",
        "~~~~## at ~~~~~~~ dot net",
        "~~~~~~~ at ~~~~ dot ~~~~~~ dot com",
        "~~~~~~ @ ~~~~~.de",
    ),
    "ip": (
        "2###:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "2###:%%%:%%%%::%%%%",
        "fe80::%%%:%%%%:%%",
    ),
    "card": (
        "37## ###### #####",
        "34#############",
        "4###.####.####.####",
        "36##-######-####",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "1-###-###-####",
        "+1 (###) ###-####",
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB##^^^^##############",
        "ES" + "#" * 22,
        "FR" + "#" * 25,
    ),
    "secret": ("AKIA" + "&" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32),
    "address": (
        "### ^~~~~ Street",
        "#### ^~~~ ^~~~~~ Ave",
        "#~ ^~~~~~~ Road",
        "^~~~~~straße ##",
        "^~~~weg #~",
        "##, rue de la ^~~~~",
        "Calle ^~~~~~, ##",
    ),
}
# Templates that count as PII only when preceded by a context cue.
_AMBIGUOUS_TEMPLATES = {
    "phone": (
        "##########",
        "###-####",
        "0## ########",
        "0# ## ## ## ##",
        "### ### ###",
        "0###/######",
    ),
    "national_id": ("#########", "### ## ####"),
    "birth_date": ("19##-0#-1#", "2#.0#.19##", "0#/1#/19##", "1#/0#/200#"),
    "secret": (
        "%" * 18,
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "*" * 24,
        "^~~~~~##!",
        "~~~~~~#",
        "*" * 11 + "#",
    ),
    "name": ("^~~ ^~~~", "^~~~~ ^~~~~~~", "^~~~ ^~~~~ ^~~~~~~~", "^~~~~~ ^~~~-^~~~~"),
}
# Hard negatives: templates that resemble PII but are not.
_NON_PII_TEMPLATES = (
    "1#:##:##",
    "%%:%%:%%:%%:%%:%%",
    "978-#-###-#####-#",
    "1" + "#" * 12,
    "9" + "#" * 14,
    "#### #### #### ####",
    "# ### ###",
    "#.#######",
    "###.###.###",
    "9##.###.##.###",
    "19##-20##",
    "## ## ## ## ## ## ##",
    "^^##^^^^########",
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "~~~~/~~~~~~-~~~~/20##",
    "~~~~~ at ~~~~~~~.com",
    "~~~~ at ~~~ dot ~~~~~",
    "key: ~~~~~~~~",
    "secret: ^~~~~~~.",
    "^~~~~~~ ##",
    "^~~~~~~~~~, 20##",
    "## ^~~~~ ^~~",
    "20## ^~~~~ ^~~~ ^~~~~~~",
)
_CUE_TEMPLATES = ("{} ", "{}: ", "{}=", '{} = "', "{} is ", "{} number ", "{} on ")


class LabelledExample(NamedTuple):
    """A text and all of its PII spans."""

    text: str
    spans: Sequence[Span]


def _fill_template(template: str, kind: str | None, rng: random.Random) -> str:
    value = "".join(rng.choice(_WILDCARDS.get(char, char)) for char in template)
    if kind == "card":
        return value[:-1] + str(-luhn_remainder(extract_digits(value[:-1] + "0")) % 10)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + value[4:]):02d}{value[4:]}"
    return value


def _generate_synthetic_value(rng: random.Random) -> tuple[str | None, str | None, str]:
    """Return the PII kind (None for a negative example), an optional context cue and the value."""
    case = rng.choice(("telling", "announced", "unannounced", "harmless"))
    templates = _UNAMBIGUOUS_TEMPLATES if case == "telling" else _AMBIGUOUS_TEMPLATES
    kind = rng.choice(list(templates))
    template = rng.choice(_NON_PII_TEMPLATES if case == "harmless" else templates[kind])
    if case in ("unannounced", "harmless"):
        return (
            None,
            rng.choice([None, rng.choice(NON_PII_CUES)]),
            _fill_template(template, None, rng),
        )
    has_cue = case == "announced" or rng.random() < 0.4
    return (
        kind,
        rng.choice(CUES[kind]) if has_cue else None,
        _fill_template(template, kind, rng),
    )


def generate_synthetic_examples(
    contexts: Sequence[str], count: int, seed: int = 0
) -> Iterator[LabelledExample]:
    """Yield random contexts with one synthetic value inserted. About half the values are PII."""
    rng = random.Random(seed)
    for _ in range(count):
        words = rng.choice(contexts or [""]).split()
        insert_at = rng.randint(0, len(words))
        kind, cue, value = _generate_synthetic_value(rng)
        cue_text = rng.choice(_CUE_TEMPLATES).format(cue) if cue else ""
        prefix = " ".join([*words[:insert_at], cue_text])
        suffix = '"' if cue_text.endswith('"') else rng.choice(("", "", ",", "."))
        text = " ".join([prefix + value + suffix, *words[insert_at:]])
        yield LabelledExample(
            text, [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
        )
