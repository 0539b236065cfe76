"""Labelled examples of personal data, for a corpus that nobody has annotated.

Made-up values and harmless look-alikes are set between words of the corpus, with and without the
words that usually announce them. The examples only train the model and are never scanned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    left,
    length,
    lit,
    nullif,
    pmod,
    regexp_replace,
    split,
    transform,
    when,
    xxhash64,
)

from wardbook.llm.spans import span
from wardbook.llm.tables import text_or_empty

# PII kind (None for negatives), cue words, and templates; ~ is any digit and ? any letter a to f.
_CARD_TEMPLATES = (
    "~~~~~~~~~~~~~~~~",
    "4~~~ ~~~~ ~~~~ ~~~~",
    "5~~~-~~~~-~~~~-~~~~",
    "3~~~ ~~~~~~ ~~~~~",
)
_PHONE_TEMPLATES = (
    "(~~~) ~~~-~~~~",
    "~~~-~~~-~~~~",
    "0~~ ~~~~ ~~~~",
    "0~ ~~ ~~ ~~ ~~",
    "+~ (~~~) ~~~-~~~~",
)
_DATE_TEMPLATES = ("19~~-0~-1~", "1~.0~.19~~", "~/2~/19~~")
_DIGITS_ONLY_TEMPLATES = ("~~~~~~~~~", "~~~~~~~~~~")
_REFERENCE_PREFIXES = ("order", "Invoice no.", "tracking", "serial", "SKU")
_CODE_TEMPLATES = ("?~?~~~~~~~~~~?~", "~?~~~~~~~~~~~~~~~~??", "~~.~~.~~.~~~")
PII_TEMPLATES = (
    ("email", ("", "write to"), ("???? [at] ????? [dot] com", "???.??(at)????.org")),
    ("ip", ("", "from"), ("2001:db8:~?~::~~?~", "2001:db8:?~:~:~?:~~~~:?:~?")),
    ("card", ("", "", "card", "Visa:", "carte", "Karte", "tarjeta"), _CARD_TEMPLATES),
    ("phone", ("", "", "call", "Tel.", "phone:", "Telefon", "fax"), _PHONE_TEMPLATES),
    ("phone", ("call", "mobile", "phone:"), ("~~~~~~~~~~",)),
    ("national_id", ("", "SSN", "social security no."), ("~~~-~~-~~~~",)),
    ("national_id", ("SSN:", "tax id", "passport"), ("~~~~~~~~~", "~~~ ~~ ~~~~")),
    ("iban", ("", "IBAN"), ("DE~~ ~~~~ ~~~~ ~~~~ ~~~~ ~~", "GB~~BANK~~~~~~~~~~~~~~")),
    ("birth_date", ("born on", "DOB:", "date of birth", "geboren am"), _DATE_TEMPLATES),
    (
        None,
        _REFERENCE_PREFIXES,
        (*_CARD_TEMPLATES, *_DIGITS_ONLY_TEMPLATES, "~~~-~~~-~~~~"),
    ),
    (
        None,
        ("", "on", "since", "version"),
        (*_DATE_TEMPLATES, "~.~~.~", "20~~-0~-2~", "1~:~~:~~"),
    ),
    (
        None,
        ("", "ISBN", "timestamp"),
        ("978~~~~~~~~~~", "978-~-~~~-~~~~~-~", "1~~~~~~~~~~~~"),
    ),
    (
        None,
        ("", "total", "#"),
        (*_DIGITS_ONLY_TEMPLATES, "~~~~~~~~~~~~ bytes", "0.~~~~~~~~~~~~~~~~"),
    ),
    (None, ("", "part"), ("19~~ 19~~ 20~~", *_CODE_TEMPLATES)),
)
_TEMPLATE_CASES = [
    (kind or "", cue, template)
    for kind, cues, templates in PII_TEMPLATES
    for cue in cues
    for template in templates
]


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = 6000, max_contexts: int = 200
) -> DataFrame:
    """Generate ``num_examples`` rows of ``(text, spans)``, using up to ``max_contexts`` text prefixes as context."""
    prefix = regexp_replace(left(text_or_empty(), lit(40)), r"[^\p{L}\p{P}\p{S} ]", "")
    sample_df = docs.select("doc_id", prefix.alias("words")).orderBy(
        xxhash64("doc_id"), "words"
    )
    contexts = ["", *(row.words for row in sample_df.limit(max_contexts).collect())]

    def choose(choices: list[str], index: Column) -> Column:
        return split(lit("\n".join(choices)), "\n")[pmod(index, lit(len(choices)))]

    def fill_placeholder(character: Column, position: Column) -> Column:
        seed = F.hash("id", position)
        digit = choose(list("0123456789"), seed)
        letter = choose(list("abcdef"), seed)
        return (
            when(character == "~", digit)
            .when(character == "?", letter)
            .otherwise(character)
        )

    kind, cue, template = (
        choose(list(values), col("id").cast("int")) for values in zip(*_TEMPLATE_CASES)
    )
    segments_df = docs.sparkSession.range(num_examples).select(
        kind.alias("kind"),
        concat_ws(" ", choose(contexts, F.hash("id")), nullif(cue, lit(""))).alias(
            "before"
        ),
        array_join(transform(split(template, ""), fill_placeholder), "").alias("value"),
        choose(contexts, F.hash(-col("id"))).alias("after"),
    )
    start = length("before") + 1
    labelled_spans = array(span(col("kind"), start, start + length("value")))
    return segments_df.select(
        concat_ws(" ", "before", "value", "after").alias("text"),
        F.filter(labelled_spans, lambda s: s.kind != "").alias("spans"),
    )
