"""Synthetic training sentences with labelled PII and non-PII hard negatives.

Prefer labelled data from your own corpus when available. All values are randomly generated from
format templates, and none is taken from a real person.
"""

import json
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    get,
    length,
    lit,
    pmod,
    replace,
    size,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    xxhash64,
)

from buyerlens.llm.pii.candidates import iban_remainder, luhn_sum

# Each placeholder in a format is replaced with a random character from its alphabet. "!" is
# replaced with a Luhn check digit and "??" with IBAN check digits.
_PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "%": digits[1:9],
    "~": ascii_lowercase,
    "^": ascii_uppercase + digits,
    "&": digits + "abcdef",
    "*": ascii_letters + digits,
}


class _ExampleTemplate(NamedTuple):
    """Pipe-delimited options for a value (``formats``), prefix (``leads``) and suffix (``tails``)."""

    kind: str | None
    formats: str
    leads: str = "|~~~~ |~~~ ~~~~~, |~~~~~. |~~~~: |\n"
    tails: str = "| ~~~~ ~~|. ~~~~~|, ~~~|\n~~~~|!! ~~~"


_EMAIL_FORMATS = "~~~~.~~~@~~~~~.com|~~é~~@~~~~.fr|~~~@~~ü~~.de|~~~~ [at] ~~~~ [dot] org|~~#(at)~~~.net"
_IP_FORMATS = (
    "1##.%#.%.1##|%#.1##.%#.%|2001:db8::&&&&:&&&|fe80::&&&&|2&&&" + ":&&&&" * 7
)
_CARD_FORMATS = "4##############!|5### #### #### ###!|4###-####-####-###!|4###.####.####.###!|37############!"
_PHONE_FORMATS = "+1 (%##) %##-####|(%##) %##-####|%##-%##-####|%##.%##.####|+44 20 #### ####|0% ## ## ## ##"
_IBAN_FORMATS = (
    "DE?? #### #### #### #### ##|GB?? WEST #### #### #### ##|ES??" + "#" * 20
)
_SECRET_FORMATS = f"sk-{'*' * 31}#|ghp_#{'*' * 35}|{'*' * 25}#|#{'*' * 20}/{'*' * 20}=="
_HEX_FORMATS = f"{'&' * 31}#|#{'&' * 39}|{'&' * 63}#|#{'^' * 39}"
_UUID_FORMAT = "&&&&&&&&-&&&&-4&&&-&&&&-&&&&&&&&&&&&"
_NUMBER_FORMATS = (
    "%######|%########|%#########|0##########|%############|################|%###-####"
)

_EXAMPLE_TEMPLATES = (
    _ExampleTemplate("email", _EMAIL_FORMATS),
    _ExampleTemplate(
        "email", _EMAIL_FORMATS, "Email: |contact us at |write to |courriel : |correo "
    ),
    _ExampleTemplate(None, "~~~~@~~~~~|~~~~@%|~~~~ (at) ~~~~|~~~@#~"),
    _ExampleTemplate("ip", _IP_FORMATS),
    _ExampleTemplate("ip", _IP_FORMATS, "IP |from host |login from |server: |client="),
    _ExampleTemplate(
        None, "1#:3#:4#|%:0#:2#|%.%.%###.%##|%#.#.3##.9##|abc::def|%.9##.###.###"
    ),
    _ExampleTemplate("card", _CARD_FORMATS),
    _ExampleTemplate(
        "card",
        f"{_CARD_FORMATS}|4### #### #### ####",
        "card number |Visa: |carte |Karte |tarjeta ",
    ),
    _ExampleTemplate("phone", _PHONE_FORMATS),
    _ExampleTemplate(
        "phone",
        f"{_PHONE_FORMATS}|%#########|0##########|0%# #######|%## ### ###|%##-####|(0%#) #### ####",
        "call |Phone: |Tel. |call me on |fax |Telefon: |téléphone : |mobile ",
    ),
    _ExampleTemplate("iban", _IBAN_FORMATS),
    _ExampleTemplate(
        "iban", _IBAN_FORMATS, "IBAN: |bank account |Konto |compte |cuenta "
    ),
    _ExampleTemplate(None, "AB## #### ####|XK##^^^^^^^^^^^^|RR#########CN"),
    _ExampleTemplate("national_id", "1##-%#-%###|4##-%#-%###"),
    _ExampleTemplate(
        "national_id",
        "2##-%#-%###|3##%#%###|5## %# %###",
        "SSN: |social security number ",
    ),
    _ExampleTemplate("secret", _SECRET_FORMATS),
    _ExampleTemplate(
        "secret",
        f"{_SECRET_FORMATS}|{_HEX_FORMATS}",
        'token = "|API_KEY=|secret: \'|password is |Bearer |TOKEN = "|Passwort: ',
        "\" ~~~~|'|\n| ~~~",
    ),
    _ExampleTemplate(
        None,
        f"{_HEX_FORMATS}|~~~~/~~~~~/20##/~~~~~-~~~~|~~~~~_~~~~~~_~~~~_v#_~~|{'#' * 24}",
    ),
    _ExampleTemplate(
        None, f"{_HEX_FORMATS}|{_UUID_FORMAT}", 'commit |sha256: |checksum = "|id |~~~ '
    ),
    _ExampleTemplate(None, _NUMBER_FORMATS),
    _ExampleTemplate(None, f"{'#' * 16}|#### #### #### ####|{'#' * 16} {'#' * 16}"),
    _ExampleTemplate(
        None,
        f"{_NUMBER_FORMATS}|%##-%##-####|%##-%#-####|978-%-##-######-#|%### #### #### ####",
        "order |invoice no. |tracking number |ISBN |serial: |Rechnung |commande |pedido |part ",
    ),
    _ExampleTemplate(
        None,
        "20##-0%-1#|1#.0%.19##|0%/2#/20##|19##-20##|%.#######|%# %# %# %#|20##-0%-1# 1#",
    ),
    _ExampleTemplate(
        None,
        "% ### ###|%#.###.###|%## ### ###|%########",
        tails=" EUR| people| km| €| ~~~~",
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and its PII ``spans``, deterministic for a given seed."""

    def random_choice(options: Column, *salts: Column) -> Column:
        hash_value = xxhash64("id", lit(seed), *salts)
        return get(options, pmod(hash_value, size(options)).cast("int"))

    def render_field(field: str) -> Column:
        def fill_placeholder(character: Column, index: Column) -> Column:
            alphabet = try_element_at(alphabets, character)
            return coalesce(
                random_choice(split(alphabet, ""), lit(field), index), character
            )

        pattern = random_choice(split(col("scene")[field], r"\|"), lit(field))
        return array_join(transform(split(pattern, ""), fill_placeholder), "").alias(
            field
        )

    alphabets = from_json(
        lit(json.dumps(_PLACEHOLDER_ALPHABETS)), "map<string, string>"
    )
    templates = from_json(
        lit(json.dumps([template._asdict() for template in _EXAMPLE_TEMPLATES])),
        "array<struct<kind: string, formats: string, leads: string, tails: string>>",
    )
    parts = (
        spark.range(count)
        .withColumn("scene", random_choice(templates))
        .select("scene.kind", *map(render_field, ("leads", "formats", "tails")))
    )
    zeroed = translate("formats", "!?", "00")
    value = replace(
        "formats", lit("!"), pmod(-luhn_sum(zeroed), lit(10)).cast("string")
    )
    value = replace(
        value, lit("??"), format_string("%02d", 98 - iban_remainder(zeroed))
    )
    start = length("leads")
    span = struct(
        "kind", start.alias("start"), (start + length("formats")).alias("end")
    )
    return parts.select(
        concat("leads", value, "tails").alias("text"),
        F.filter(array(span), lambda span: span["kind"].isNotNull()).alias("spans"),
    )
