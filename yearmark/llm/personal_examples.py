"""Synthetic labelled sentences for training the PII model when no other labelled data is available.

To avoid storing real personal data as a training set, Spark fills format templates with random
digits and words, and embeds them in informative or neutral context. In a format, ``#`` is a digit,
``^`` a hexadecimal digit, ``~`` a word and ``*`` a capitalised word.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    initcap,
    length,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)


class ExampleTemplate(NamedTuple):
    """Value formats and their surrounding context, with alternatives separated by ``|``."""

    is_personal: bool
    formats: str
    before: str = ""
    after: str = ""


PHONE_FORMATS = "(###) ###-####|###-###-####|###.###.####|1-###-###-####|+## ## ### ####|+# (###) ###-####"
NATIONAL_PHONE_FORMATS = "0## ### ####|0# ## ## ## ##|0### #######|0###/######|###-####|##########|### ### ###"
CARD_FORMATS = "################|#### #### #### ####|####-####-####-####"
NUMBER_FORMATS = "########|#########|##########|############|###-#######-##"
DATE_FORMATS = "19##-0#-1#|1#/0#/19##|2#.0#.19##|1# March 19##|July 2#, 20##|20##-1#-2#"

EXAMPLE_TEMPLATES = (
    ExampleTemplate(True, PHONE_FORMATS, "|||call |Phone: |reach me on |fax "),
    ExampleTemplate(
        True,
        NATIONAL_PHONE_FORMATS,
        "call me at |Tel. |mobile: |phone number is |Contact: |Telefon ",
    ),
    ExampleTemplate(True, CARD_FORMATS, "|||card |Visa |paid with card no. "),
    ExampleTemplate(
        True,
        NUMBER_FORMATS,
        "account number |acct: |passport no. |patient |Konto |licence no. ",
    ),
    ExampleTemplate(True, "###-##-####", "||SSN: |social security number "),
    ExampleTemplate(
        True, f"DE## #### #### #### #### ##|GB##WEST{'#' * 14}|FR{'#' * 25}", "|IBAN "
    ),
    ExampleTemplate(
        True,
        "^^^^:^^^:^^^^:^:^^^^:^^^^:^^:^^^^|2001:^^^::^^^^:^^|fe80::^^^^:^^^^",
        "|from ",
    ),
    ExampleTemplate(
        True, DATE_FORMATS, "born on |Date of birth: |DOB |birthday is |geboren am "
    ),
    ExampleTemplate(
        True,
        "~ at ~ dot com|~.~ [at] ~ [dot] org|~(at)~.net|~## @ ~.com",
        "|write to |mail ",
    ),
    ExampleTemplate(
        True, "## * Street|#### * * Ave|# * Road|### * Lane", "|lives at |Address: "
    ),
    ExampleTemplate(True, "Mr. *|Mrs. * *|Dr * *|Ms *|Prof. * *", "|Dear |signed by "),
    ExampleTemplate(
        False,
        f"{NUMBER_FORMATS}|{CARD_FORMATS}",
        "order |Invoice no. |tracking |serial: |ticket |SKU ",
    ),
    ExampleTemplate(
        False,
        "###-##-####|###-###-####|###-####|AB##CDEF####",
        "part |model |order |build ",
    ),
    ExampleTemplate(False, "978-#-###-#####-#|978##########", "ISBN |"),
    ExampleTemplate(
        False, "16########|17###########|20##0#1#|#######", "|timestamp |id="
    ),
    ExampleTemplate(False, DATE_FORMATS, "|||on |published |Updated: |released "),
    ExampleTemplate(
        False,
        "19##-20##|20## - 20##|##-##|###-###|#/##|##/##",
        "||pages |score |range ",
    ),
    ExampleTemplate(
        False,
        "#.#.##|##.#.####|#.##|###.######|#.#####|#.##.#.###",
        "||version |price |$",
    ),
    ExampleTemplate(
        False,
        "# ### ###|##.###.###|## ###|########",
        "|total |population ",
        "| people| bytes",
    ),
    ExampleTemplate(False, "# ## # ##|## ## ##|### ## ###|#### ####|0 0 0 00", "|row "),
    ExampleTemplate(False, "1#:2#:3#|0#:1#:5#|20##-0#-1# 1#:2#:3#", "|at "),
    ExampleTemplate(
        False, f"^^^^a########f{'^' * 20}|E^^AB{'#' * 12}F^^^^^^^^|0.{'#' * 17}"
    ),
    ExampleTemplate(False, "~ at ~.com|~ at ~.org", "is |read |found "),
)

# Synthetic filler words, and the separators that may appear between a value and the next word.
FILLER_WORDS = "the and of to is was for with alder brook cedar dunmore elm farrow glen harbor ivel juno"
ENDINGS = " | | |. |, |.\n|\n|! |) |; |*** "


def generate_synthetic_examples(spark: SparkSession, count: int = 6_000) -> DataFrame:
    """Generate ``count`` deterministic rows of ``text`` and its labelled PII ``spans``."""

    def choose_by_hash(choices: Column, *salt: Column | str) -> Column:
        return choices[pmod(xxhash64("id", *map(lit, salt)), size(choices)).cast("int")]

    def choose_alternative(alternatives: Column | str, salt: str) -> Column:
        return choose_by_hash(split(lit(alternatives), r"\|"), salt)

    def fill_placeholders(fmt: Column | str, salt: str) -> Column:
        def substitute_char(char: Column, index: Column) -> Column:
            word = choose_by_hash(lit(FILLER_WORDS.split()), salt, index)
            return (
                when(char == "#", choose_by_hash(lit(list("0123456789")), salt, index))
                .when(
                    char == "^",
                    choose_by_hash(lit(list("0123456789abcdef")), salt, index),
                )
                .when(char == "~", word)
                .when(char == "*", initcap(word))
                .otherwise(char)
            )

        return array_join(transform(split(lit(fmt), ""), substitute_char), "")

    templates = array(
        *(
            struct(*(lit(v).alias(k) for k, v in template._asdict().items()))
            for template in EXAMPLE_TEMPLATES
        )
    )
    template = col("recipe")
    suffix = concat(
        choose_alternative(template.after, "after"),
        choose_alternative(ENDINGS, "end"),
        fill_placeholders("~ ~.", ""),
    )
    sampled_df = spark.range(count).withColumn(
        "recipe", choose_by_hash(templates, "recipe")
    )
    parts_df = sampled_df.select(
        template.is_personal.alias("is_personal"),
        concat(
            fill_placeholders("* ~ ~ ", "lead"),
            choose_alternative(template.before, "before"),
        ).alias("head"),
        fill_placeholders(
            choose_alternative(template.formats, "format"), "value"
        ).alias("value"),
        suffix.alias("tail"),
    )
    start = length("head")
    span = struct(start.alias("start"), (start + length("value")).alias("end"))
    return parts_df.select(
        concat("head", "value", "tail").alias("text"),
        when(col("is_personal"), array(span)).otherwise(array()).alias("spans"),
    )
