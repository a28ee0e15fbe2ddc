"""Synthetic training examples for the PII classifier, for corpora without annotated spans.

Synthetic PII values and hard negatives are inserted into corpus passages, with and without a preceding cue word.
In a template, `#` is a random digit, `%` a hex digit, `~` a lowercase letter and `*` any letter or digit.
"""

from string import ascii_letters, ascii_lowercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlytally.llm.expressions import let
from earlytally.llm.pii_candidates import CUES, OTHER_CUES

_ALPHABETS = {
    "#": digits,
    "%": digits + "abcdef",
    "~": ascii_lowercase,
    "*": ascii_letters + digits,
}

# Templates labeled as PII by format alone, unless preceded by a non-PII cue.
_DISTINCTIVE_TEMPLATES = {
    "email": (
        "~~~~~ [at] ~~~~~~ [dot] com",
        "~~~.~~~~(at)~~~~~.org",
        "~~~~~~## at ~~~~ dot net",
        "~~~~ @ ~~~~~~.de",
    ),
    "ip": (
        "2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%",
        "2%%%:%%%::%%%%:%%",
        "fe80::%%%%:%%%:%%%%:%%%%",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0## #### ####",
        "0###/#######",
    ),
    "ssn": ("1##-##-####", "5##-##-####"),
    "iban": (
        "DE?? #### #### #### #### ##",
        "ES??####################",
        "AT?? #### #### #### ####",
    ),
}
# Templates labeled as PII only when preceded by a cue for their kind.
_AMBIGUOUS_TEMPLATES = {
    "card": (
        "#### #### #### ####",
        "################",
        "####-####-####-####",
        "####.####.####.####",
    ),
    "phone": ("##########", "### ### ###", "###-####"),
    "ssn": ("#########", "### ## ####"),
    "secret": (
        "%" * 18,
        "%" * 32,
        "%" * 40,
        "*" * 12 + "#~#",
        "~~_" + "*" * 28 + "#~#",
    ),
}
_NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "1#.0#.19##",
    "1#:3#:0#",
    "19##-20##",
    "##.##",
    "#.##.###",
    "### ###",
    "3##.#.4##.#",
    "978-#-##-######-#",
    "~~~~~~~~~~~#",
    "~~~~-~~~~~-20##",
    "look at the dot ~~~~~",
)
_FILLERS = (" ", ": ", " = ", "=", ' = "', " is ", " number ", " us on ")
_PASSAGES, _PASSAGE_CHARS = 200, 40


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = 4_000
) -> DataFrame:
    """Generate `num_examples` rows of `text` and ground-truth `spans`, using short passages from at most 200 `docs`."""
    passages = docs.select(
        F.right("text", F.lit(_PASSAGE_CHARS)).alias("passage")
    ).filter("passage NOT RLIKE '[0-9@]'")
    passages = [
        "",
        *(
            row.passage
            for row in passages.orderBy(F.xxhash64("passage")).take(_PASSAGES)
        ),
    ]

    def choose(options: Column, salt: str) -> Column:
        return F.get(
            options, F.pmod(F.xxhash64("id", F.lit(salt)), F.size(options)).cast("int")
        )

    template_specs = [
        *(
            (template, kind, True)
            for kind, templates in _DISTINCTIVE_TEMPLATES.items()
            for template in templates
        ),
        *(
            (template, kind, False)
            for kind, templates in _AMBIGUOUS_TEMPLATES.items()
            for template in templates
        ),
        *((template, "", False) for template in _NON_PII_TEMPLATES),
    ]
    template, kind, is_distinctive = (
        choose(F.lit(list(options)), "mask") for options in zip(*template_specs)
    )
    df = docs.sparkSession.range(num_examples).withColumns(
        {"mask": template, "kind": kind, "distinctive": is_distinctive}
    )
    df = df.withColumn(
        "setting", choose(F.lit(["announced", "bare", "disowned"]), "setting")
    )

    cues = F.create_map(
        *(F.lit(entry) for kind, words in CUES.items() for entry in (kind, list(words)))
    )
    pii_cue = choose(
        F.coalesce(
            F.try_element_at(cues, F.col("kind")), F.flatten(F.map_values(cues))
        ),
        "cue",
    )
    non_pii_cue = choose(F.lit(list(OTHER_CUES)), "cue")
    cue = F.when(F.col("setting") == "announced", pii_cue).when(
        F.col("setting") == "disowned", non_pii_cue
    )
    cue_phrase = F.coalesce(
        F.concat(cue, choose(F.lit(list(_FILLERS)), "filler")), F.lit("")
    )
    prefix = F.concat(choose(F.lit(passages), "before"), F.lit(" "), cue_phrase)
    df = df.withColumns(
        {
            "lead": prefix,
            "value": let(_fill_template(F.col("mask")), _with_check_digits),
        }
    )

    is_pii = F.expr(
        "kind != '' AND (setting = 'announced' OR setting = 'bare' AND distinctive)"
    )
    span = F.expr(
        "struct(length(lead) AS start, length(lead) + length(value) AS end, kind)"
    )
    suffix = F.concat(
        choose(F.lit([" ", ". ", ", ", "\n", '" ']), "end"),
        choose(F.lit(passages), "after"),
    )
    return df.select(
        F.concat("lead", "value", suffix).alias("text"),
        F.array_compact(F.array(F.when(is_pii, span))).alias("spans"),
    )


def _fill_template(template: Column) -> Column:
    def fill_placeholder(character: Column, i: Column) -> Column:
        replacements = (
            F.when(
                character == symbol,
                F.substr(
                    F.lit(alphabet),
                    F.pmod(F.hash("id", i), len(alphabet)) + 1,
                    F.lit(1),
                ),
            )
            for symbol, alphabet in _ALPHABETS.items()
        )
        return F.coalesce(*replacements, character)

    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")


def _with_check_digits(value: Column) -> Column:
    """Replace the `??` after an IBAN's country code with valid check digits."""
    country_digits = (
        (F.ascii(F.substring(value, pos, 1)) - 55).cast("string") for pos in (1, 2)
    )
    number = F.concat(
        F.regexp_replace(value, "[^0-9]", ""), *country_digits, F.lit("00")
    ).try_cast("decimal(38, 0)")
    check_digits = F.lpad((98 - number % 97).cast("string"), 2, "0")
    return F.when(
        value.contains("??"), F.replace(value, F.lit("??"), check_digits)
    ).otherwise(value)
