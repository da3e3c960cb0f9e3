"""Generate training data for an unlabelled corpus by injecting synthetic PII and hard negatives into its passages."""

import re
import string
from collections.abc import Iterator
from functools import partial
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fretscope.llm.fitting import bounded_sample
from fretscope.llm.personal_patterns import Span, is_card
from fretscope.llm.personal_words import CUES, FUNCTION_WORDS
from fretscope.sources.tables import create_small_df

_GIVEN_NAMES = CUES["given_name"].title().split()

# Common surnames in English, German, French and Spanish.
_SURNAMES = (
    "Bernard Brown Davis Dubois Fernández Fischer García Johnson Jones López Martin Miller Müller Schmidt Smith "
    "Taylor Weber Williams Wilson"
).split()

# Templates that contain PII. {kind:value} placeholders are labelled; {value} placeholders are not.
_PII_TEMPLATES = (
    "{title} {name:person}",
    "{title} {name:surname}",
    "{title} {name:person} said",
    "Dear {name:person},",
    "Dear {title} {name:surname},",
    "Name: {name:person}\n",
    "My name is {name:person}.",
    "Kind regards,\n{name:person}\n",
    "Sincerely, {name:person}.",
    "{name:known_person}",
    "{name:known_person}, {invented}",
    "{name:known_person} and {name:person}.",
    "{name:given_name} {word}",
    "{greeting} {name:first_name},",
    "{greeting} {name:person}!",
    "{farewell},\n{name:first_name}\n",
    "{farewell}, {name:person}\n",
    "{naming}: {name:person}\n",
    "{contact} {name:person}",
    "{contact} {name:person}. {invented}",
    "{contact} {name:person} {conjunction} {name:person}",
    "{name:person} {speech} {word}",
    "{speech} {name:person},",
    '{secret_cue} = "{secret:secret}"',
    "{secret_cue}={secret:secret}",
    "{secret_cue}: {secret:secret}",
    '"{secret_cue}": "{secret:secret}"',
    "{secret_cue} = '{secret:secret}'",
    "{secret_cue}: {secret:secret}\n",
    "the {secret_cue} is {secret:secret}",
    "Authorization: Bearer {secret:secret}",
    "{phone_cue} {phone:local_phone}",
    "{phone_cue}: {phone:local_phone}",
    "{phone:phone} {card:card}",
    "{ip} {card:card}",
    "lives at {address:address},",
    "{address:address}",
)

# Templates that resemble PII but contain none.
_HARD_NEGATIVE_TEMPLATES = (
    "order {non_card}",
    "{non_card}",
    "commit {hex}",
    "{hex}",
    "{figure}",
    "{figure} {figure}",
    "version {figure}",
    "in {invented} {invented}",
    "{invented} {figure}",
    "{figure} {invented} {invented}",
    "the {acronym} {invented} {invented}, {invented} {figure}",
    "{word}{symbols} {invented}{symbols} {acronym}{symbols}",
    "the {plain_cue} {word}",
    "a {plain_cue} {word} {invented}",
    "the {plain_cue}. {invented}",
    "the {any_cue}{stop}{invented} {word}",
    "{any_cue}{stop}{invented}{stop}{invented}",
    "{any_cue}{symbols} {invented}{symbols}",
    "{plain_cue} {figure}",
    *["{clutter}"] * 4,
    *["{function_word} {proper_noun}"] * 3,
    "{contact} {invented} {word}",
    "{contact} {acronym} {figure}",
    "{contact} {invented} {institution}",
    "{contact} {invented} {invented} {institution}",
    "{invented} {institution} {speech} {word}",
    "{secret_cue}{assignment}{code}",
    "{secret_cue}{assignment}{code}, {word}",
    "the {secret_cue} is {code}",
)

_TITLES = "Mr. Mr Mrs. Ms. Miss Dr. Dr Prof. Herr Frau Monsieur Madame Mme Señor Señora Sr. Sra.".split()
_SECRET_CUES = "token password passwd Passwort contraseña secret apikey api_key API_KEY access_token".split()
_SECRET_CUES += "Password PASSWORD Token SECRET passphrase pwd secret_key".split()
_ALL_CUES = " ".join(
    words for kind, words in CUES.items() if kind not in ("title", "given_name")
).split()
_PHONE_CUES = (
    "phone Phone Tel. tel telephone Telefon téléphone teléfono mobile fax call".split()
)
_AMBIGUOUS_CUES = "name key token secret call phone password mobile road drive".split()
_STREET_TYPES = CUES["address"].title().split()

# Each # in these formats is replaced with a random digit.
_LOCAL_PHONE_FORMATS = (
    "###-###-####",
    "(###) ###-####",
    "0## ########",
    "0# ## ## ## ##",
    "###-####",
)
_NUMBER_FORMATS = (
    "#",
    "##",
    "####",
    "#.#",
    "#.##.#",
    "####-##-##",
    "##:##",
    "#,###.##",
    "+# ###",
    "9##.###.#.##",
    "######",
)

_PASSAGE_CHARS = 400
_POSSIBLE_PII_PATTERN = re.compile("[0-9@]")
_PLACEHOLDER_PATTERN = re.compile(r"\{(?:(\w+):)?(\w+)\}")
_SCHEMA = "text string, spans array<struct<kind string, start long, end long>>"


def generate_pii_examples(
    docs: DataFrame, n_examples: int = 1000, max_chars: int = 20_000_000
) -> DataFrame:
    """Generate `n_examples` labelled (text, spans) rows from passages of the corpus.

    Samples at most `n_examples` documents and `max_chars` characters in total. Corpus words serve as negative
    examples; words containing a digit or an @ are dropped because they may be real PII. Names are repeated without
    their cue word to train the skip edges. Synthetic passages are used only if the corpus has no text.
    """
    texts = docs.select(F.col("text").cast("string")).filter("text != ''")
    sample = [row.text for row in bounded_sample(texts, "text", n_examples, max_chars)]
    random, rows = Random(0), []
    for i in range(n_examples):
        text = sample[i % len(sample)] if sample else _random_passage(random)
        start = (
            text.rfind(" ", 0, random.randint(0, max(0, len(text) - _PASSAGE_CHARS)))
            + 1
        )
        words = [
            word
            for word in text[start : start + _PASSAGE_CHARS].split(" ")
            if not _POSSIBLE_PII_PATTERN.search(word)
        ]
        rows.append(_inject_pii(words or [""], random))
    return create_small_df(docs.sparkSession, rows, StructType.fromDDL(_SCHEMA))


def _inject_pii(words: list[str], random: Random) -> dict:
    templates = random.sample(_PII_TEMPLATES, 3) + random.sample(
        _HARD_NEGATIVE_TEMPLATES, 3
    )
    insertions = [list(_fill_template(template, random)) for template in templates]
    for kind, value in [
        part
        for insertion in insertions
        for part in insertion
        if part[0] in ("name", "secret")
    ]:
        insertions += [
            [(kind, random.choice([value, *value.split()]))]
            for _ in range(random.choice([0, 0, 1, 2, 4]))
        ]
    segments = [[(None, word)] for word in words]
    for insertion in insertions:
        suffix = random.choice([" ", " ", " ", ", ", ". ", "\n", ") "]) + random.choice(
            words
        )
        segments.insert(random.randint(0, len(segments)), [*insertion, (None, suffix)])

    text, spans = "", []
    for segment in segments:
        for kind, value in segment:
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value
        text += " "
    return {"text": text, "spans": spans}


def _fill_template(template: str, random: Random) -> Iterator[tuple[str | None, str]]:
    """Fill in a template and yield its parts as (PII kind, text) pairs. The kind is None for unlabelled parts."""
    position = 0
    for placeholder in _PLACEHOLDER_PATTERN.finditer(template):
        yield None, template[position : placeholder.start()]
        yield placeholder[1], _VALUE_GENERATORS[placeholder[2]](random)
        position = placeholder.end()
    yield None, template[position:]


def _random_word(random: Random) -> str:
    syllables = [
        random.choice("bcdfghklmnprstvz") + random.choice("aeiou") for _ in range(6)
    ]
    return "".join(syllables)[: random.randint(2, 12)]


def _random_passage(random: Random) -> str:
    words = [
        _random_word(random) for _ in range(10)
    ] + "the a of and in to is it".split()
    sentences = [
        " ".join(random.choices(words, k=random.randint(1, 12))).capitalize() + "."
        for _ in range(6)
    ]
    return random.choice([str, str, str, str, str, str, str.upper, str.title])(
        random.choice(" \n").join(sentences)
    )


def _random_name(known_names: list[str], random: Random) -> str:
    return (
        random.choice(known_names)
        if random.random() < 0.3
        else _random_word(random).capitalize()
    )


def _random_surname(random: Random) -> str:
    prefix = random.choices(
        ["", f"{_random_word(random).capitalize()}-", "Mc", "O'"], [20, 2, 1, 1]
    )[0]
    return prefix + _random_name(_SURNAMES, random)


def _random_cue(kind: str, random: Random) -> str:
    return random.choice([str, str.capitalize])(random.choice(CUES[kind].split()))


def _random_secret_placeholder(random: Random) -> str:
    """Return a placeholder or expression of the kind used in place of a secret in code and documentation."""
    templates = (
        "{}",
        "{}.{}",
        "{}.{}()",
        "{}_{}",
        "<{}>",
        "${}",
        "{}({})",
        "{}[0]",
        "*{}*",
        "{}/{}",
        "None",
        "0",
        "12",
    )
    return random.choice(templates).format(_random_word(random), _random_word(random))


def _random_noise(random: Random) -> str:
    """Return identifiers, numbers and capitalised words mixed with punctuation, as found in code and tables."""
    templates = "{0}#", "{1}", "{1}{1}", "{2}", "{2}#", "#", "##", "###", "####", "#{0}"
    parts = [
        random.choice(templates).format(
            word := _random_word(random), word.capitalize(), word.upper()
        )
        for _ in range(4)
    ]
    return "".join(
        _random_digits(part, random)
        + random.choice([*" -_./(", ", ", " = ", ": ", "\n  "])
        for part in parts
    )


def _random_digits(template: str, random: Random) -> str:
    return "".join(
        random.choice(string.digits) if character == "#" else character
        for character in template
    )


def _random_card_like_number(random: Random, passes: bool) -> str:
    prefix = _random_digits("#" * random.choice([12, 14, 15, 15, 15]), random)
    return random.choice(
        [prefix + digit for digit in string.digits if is_card(prefix + digit) == passes]
    )


def _random_hex(random: Random) -> str:
    return random.randbytes(random.choice([4, 8, 16, 20, 32])).hex()


def _random_secret(random: Random) -> str:
    alnum = "".join(
        random.choices(string.ascii_letters + string.digits, k=random.randint(8, 40))
    )
    prefixed = random.choice("-_.").join(
        [_random_word(random)[:4], *random.sample([_random_word(random), alnum], 2)]
    )
    words = [
        random.choice([str, str.capitalize])(_random_word(random)),
        _random_digits("#" * random.randint(1, 4), random),
    ]
    password = "".join(
        part + random.choice(["", *"!#$%&*+-/?@_"])
        for part in random.sample([*words, _random_word(random)], 3)
    )
    return random.choice(
        [
            _random_hex(random),
            alnum,
            alnum.upper(),
            "".join(words),
            prefixed,
            password,
            password,
        ]
    )


_VALUE_GENERATORS = {
    "title": lambda random: random.choice(_TITLES),
    "person": lambda random: f"{_random_name(_GIVEN_NAMES, random)} {_random_surname(random)}",
    "known_person": lambda random: f"{random.choice(_GIVEN_NAMES)} {_random_surname(random)}",
    "given_name": lambda random: random.choice(_GIVEN_NAMES),
    "first_name": lambda random: _random_name(_GIVEN_NAMES, random),
    "greeting": lambda random: random.choice(
        "Dear Hi Hello Hallo Bonjour Hola Thanks".split()
    ),
    "farewell": lambda random: random.choice("Thanks Regards Sincerely Cheers".split()),
    "conjunction": lambda random: random.choice(["and", "or"]),
    "institution": lambda random: random.choice(
        CUES["institution"].split()
    ).capitalize(),
    **{kind: partial(_random_cue, kind) for kind in ("naming", "contact", "speech")},
    "any_cue": lambda random: random.choice(_ALL_CUES),
    "stop": lambda random: random.choice(
        [". ", ".  ", ".\n", ".\n\n", "? ", "). ", '". ', "; ", " (", ' "']
    ),
    "assignment": lambda random: random.choice(["=", " = ", ": ", " "]),
    "code": _random_secret_placeholder,
    "clutter": _random_noise,
    "function_word": lambda random: random.choice(
        FUNCTION_WORDS.replace(" by ", " ").split()
    ),
    "proper_noun": lambda random: " ".join(
        _random_word(random).capitalize() for _ in range(random.randint(1, 3))
    ),
    "surname": _random_surname,
    "address": lambda random: f"{random.randint(1, 2000)} {_random_word(random).capitalize()} {random.choice(_STREET_TYPES)}",
    "secret_cue": lambda random: random.choice(_SECRET_CUES),
    "phone_cue": lambda random: random.choice(_PHONE_CUES),
    "plain_cue": lambda random: random.choice(_AMBIGUOUS_CUES),
    "secret": _random_secret,
    "hex": _random_hex,
    "phone": lambda random: _random_digits("+1 (###) ###-####", random),
    "local_phone": lambda random: _random_digits(
        random.choice(_LOCAL_PHONE_FORMATS), random
    ),
    "ip": lambda random: _random_digits("1##.##.1##.##", random),
    "card": lambda random: _random_card_like_number(random, passes=True),
    "non_card": lambda random: _random_card_like_number(random, passes=False),
    "figure": lambda random: _random_digits(random.choice(_NUMBER_FORMATS), random),
    "word": _random_word,
    "acronym": lambda random: _random_word(random).upper(),
    "symbols": lambda random: random.choice(string.punctuation) * random.randint(1, 3),
    "invented": lambda random: _random_word(random).capitalize(),
}
