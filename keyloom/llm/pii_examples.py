"""Synthetic labelled training data for the default PII detector.

Annotated PII is rarely available, so each text is generated from a context cue and a value template. No
value is real. In a template, `#` is a digit, `^` an uppercase letter, `~` a lowercase letter, `%` a
hexadecimal digit and `?` any letter or digit. Negative examples resemble PII but contain none.
"""

import string
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.sources.scratch import create_literal_df

_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "%": "0123456789abcdef",
    "?": string.ascii_letters + string.digits,
}

# Per kind: (unambiguous templates, ambiguous templates that need a preceding cue, cues).
_PII_TEMPLATES = {
    "email": (
        (
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~~.~~~~~(at)~~~~~.org",
            "~~~~## at ~~~~~ dot net",
            "~~~~~~[at]~~~~.~~",
        ),
        (),
        ("email: ", "mail me: ", "contact "),
    ),
    # Use the payment networks' published test numbers, since random ones would usually fail the Luhn check.
    "card": (
        (
            "4111111111111111",
            "5555555555554444",
            "378282246310005",
            "4012 8888 8888 1881",
            "5105-1051-0510-5100",
        ),
        ("####.####.####.####", "#### #### #### ####"),
        ("card ", "Visa: ", "credit card no. "),
    ),
    "phone": (
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "(0##) #### ####",
            "+# (###) ###-####",
            "+## ## #### ####",
            "+###########",
        ),
        (
            "##########",
            "### ### ####",
            "###-####",
            "0### #######",
            "0####/######",
            "### ## ## ##",
        ),
        (
            "phone: ",
            "Tel. ",
            "call me on ",
            "mobile ",
            "fax ",
            "Telefon ",
            "teléfono ",
            "téléphone : ",
        ),
    ),
    "id": (
        ("###-##-####",),
        ("#########", "^########", "^^#######", "########^", "##################"),
        (
            "SSN: ",
            "passport no. ",
            "social security number ",
            "ID card ",
            "DNI ",
            "tax id ",
            "Ausweis ",
        ),
    ),
    "account": (
        (
            "DE## #### #### #### #### ##",
            "GB##^^^^##############",
            "FR## #### #### #### #### #### ###",
            "ES" + "#" * 22,
        ),
        (),
        ("IBAN ", "account: ", "bank transfer to "),
    ),
    "device": (
        (
            "%%:%%:%%:%%:%%:%%",
            "2001:%%%:%%%%:%%%%:%%%:%%%%:%%%:%%%%",
            "fe80::%%%%:%%%%:%%%%:%%%%",
        ),
        ("2001:%%%::%%",),
        ("MAC ", "IP address ", "client ", "login from "),
    ),
    "birth": (
        (),
        ("19##-0#-1#", "1#/0#/19##", "2#.0#.19##", "#/#/##", "200#-1#-2#"),
        (
            "born ",
            "born on ",
            "date of birth: ",
            "DOB ",
            "geboren am ",
            "née le ",
            "nacido el ",
        ),
    ),
    "address": (
        (
            "### ^~~~~ Street",
            "## ^~~~~~ Avenue",
            "#### ^~~~ ^~~~~~ Road",
            "# ^~~~~~~ Lane",
            "### ^~~~~ Drive",
        ),
        ("## ^~~~~~ ^~~~~",),
        ("lives at ", "address: ", "ship to "),
    ),
    "secret": (
        (
            "AKIA^^#^^^#^^^^^#^^^",
            "AKIA^#^#^^##^^#^^#^^",
            "AKIA" + "^" * 16,
            "ghp_#" + "?" * 35,
            "sk-#" + "?" * 31,
        ),
        (
            "#" + "%" * 17,
            "%" * 31 + "#",
            "%" * 39 + "#",
            "???#????",
            "^~~~~~~##",
            "???????#????????????????",
        ),
        (
            "password=",
            "password: ",
            'token = "',
            "api_key=",
            "secret: ",
            "Bearer ",
            "Passwort: ",
            "access key ",
        ),
    ),
}

# Templates that are never PII, regardless of the preceding context.
_NEGATIVE_TEMPLATES = (
    "##:##:##",
    "#:##:##",
    "#.##.##",
    "#.#.####",
    "19##-20##",
    "1### 1### 2###",
    "## ### ###",
    "###.###.###",
    "978-#-##-######-#",
    "~~~~~~~#",
    "~~~~_~~~#",
    "~~~~~-19##",
    "20## ^~~~~ ^~~~~~ ^~~~",
    "~~~~ at ~~~~~~.com",
    "%%%%%%%#-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "~~~/~~~~/####",
    "CVE-20##-#####",
    "^^^#####^^",
    "################",
)
_NEUTRAL_CUES = (
    "order ",
    "invoice no. ",
    "version ",
    "commit ",
    "checksum: ",
    "ISBN ",
    "published ",
    "updated on ",
    "total: ",
    "page=",
    'name = "',
    "ref ",
    "see ",
)
_PREFIX_TEMPLATES = (
    "",
    "~~~~~ ~~~ ~~~~~~~ ",
    "^~~~ ~~ ~~~~~, ",
    "~~~~~~ ~~~~.\n",
    "~~ ~~~~~~~~ ~~~~ ~~~. ",
)
_SUFFIX_TEMPLATES = ("", " ~~~~ ~~~~~~", ". ^~~~~ ~~~", ", ~~~ ~~~~", "\n", '" ~~~~~')


def generate_example_texts(
    spark: SparkSession, samples_per_template: int = 6
) -> DataFrame:
    """Generate (text, spans) rows, with `samples_per_template` rows for each pairing of cue and value template."""
    templates = []
    for kind, (unambiguous, ambiguous, cues) in _PII_TEMPLATES.items():
        templates += product(
            [kind], [*cues, "", "", "", "see ", 'name = "'], unambiguous
        )
        templates += product([kind], cues, ambiguous)
        templates += product([None], [*_NEUTRAL_CUES, "", "", ""], ambiguous)
    templates += product([None], [*_NEUTRAL_CUES[::3], "", ""], _NEGATIVE_TEMPLATES)
    indexed_templates = [(index, *template) for index, template in enumerate(templates)]

    templates_df = create_literal_df(
        spark,
        indexed_templates,
        "template int, kind string, wording string, shape string",
    )
    templates_df = templates_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(samples_per_template)))
    )
    parts_df = templates_df.select(
        "kind",
        F.concat(_fill_template(_choose_template(_PREFIX_TEMPLATES)), "wording").alias(
            "before"
        ),
        _fill_template(F.col("shape")).alias("value"),
        _fill_template(_choose_template(_SUFFIX_TEMPLATES)).alias("after"),
    )
    span = F.struct(
        "kind",
        F.length("before").alias("start"),
        (F.length("before") + F.length("value")).alias("end"),
    )
    spans = F.filter(F.array(span), lambda candidate: candidate["kind"].isNotNull())
    return parts_df.select(
        F.concat("before", "value", "after").alias("text"), spans.alias("spans")
    )


def _sample_index(num_choices: Column | int, *salt: Column) -> Column:
    return F.pmod(F.hash("template", "copy", *salt), F.lit(num_choices))


def _choose_template(templates: tuple[str, ...]) -> Column:
    return F.lit(list(templates))[_sample_index(len(templates), F.lit(len(templates)))]


def _fill_template(template: Column) -> Column:
    alphabets = F.create_map(
        *(F.lit(text) for entry in _ALPHABETS.items() for text in entry)
    )

    def sample_character(symbol, index):
        alphabet = F.coalesce(alphabets[symbol], symbol)
        return F.substring(
            alphabet,
            _sample_index(F.greatest(F.length(alphabet), F.lit(1)), index, template)
            + 1,
            1,
        )

    return F.array_join(F.transform(F.split(template, ""), sample_character), "")
