"""Synthetic annotated sentences for training the default PII model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, sequence

from twinledger.llm.pii_candidates import CONTEXT_KEYWORDS, luhn_check_sql
from twinledger.operators.frames import create_literal_df

# In a template, # is a digit, ? a letter, * a hex digit, and a trailing ! the Luhn check digit.
# These formats are PII unless a context keyword indicates another kind of number.
_DISTINCTIVE_TEMPLATES = {
    "email": (
        "????? [at] ????? [dot] com",
        "???.????(at)?????.org",
        "???## [at] ?????.de",
        "????? at ?????? dot net",
        "???é?.??@?????.fr",
        "??ü??.##@????#.?????.com",
        "????? @ ?????.com",
    ),
    "ip": (
        "2001:db8:****:****:****:****:****:****",
        "fe80::****:***:****",
        "2a0#:***::#",
    ),
    "card": ("4###.####.####.###!", "5###.####.####.###!"),
    "phone": ("(###) ###-####", "###-###-####", "###.###.####", "+## ##/#######"),
    "national_id": ("###-##-####",),
    "iban": ("DE## #### #### #### #### ##", "FR" + "#" * 25, "GB##ABCD##############"),
}
# These formats are detectable even next to another number, such as a card's expiry date.
_FIXED_TEMPLATES = {
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "23## #### #### ###!",
        "4###-####-####-###!",
        "37## ###### ####!",
        "34############!",
    ),
    "phone": ("+# (###) ###-####", "+#-###-###-####", "(###) ###-####", "###-###-####"),
    "national_id": ("###-##-####",),
}
# These formats are PII only when preceded by a context keyword for their kind.
_AMBIGUOUS_TEMPLATES = {
    "email": ("????# at ?????.com",),
    "card": (
        "4###############",
        "5### #### #### ####",
        "####-####-####-####",
        "################",
    ),
    "phone": (
        "##########",
        "0## ########",
        "0# ## ## ## ##",
        "###-####",
        "### ### ####",
    ),
    "national_id": ("#########", "### ## ####"),
}
# Negative examples: dates, times, amounts, versions and codes.
_NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "1#.0#.19##",
    "0#/1#/20##",
    "19##-20##",
    "19## 19## 20## 20## 20##",
    "20##-0#-2# 1#:3#:0#",
    "1#:2#:5#",
    "##",
    "#####",
    "# ### ###",
    "## ## ## ###",
    "#######.##",
    "#.########",
    "#.##.####.3##",
    "978-#-####-####-#",
    "**:**:**:**:**:**",
    "########################",
    "AB## #### ####",
    "???? at #.##",
    "????? at ????.?????? #",
    "???@#.##",
)


def generate_synthetic_examples(
    spark: SparkSession, examples_per_spec: int = 60
) -> DataFrame:
    """Generate sentences in ``text``, annotated with PII ``spans`` of kind, start and end."""
    specs = []
    for kind, templates in _DISTINCTIVE_TEMPLATES.items():
        specs += [
            (kind, template, keywords, True)
            for template in templates
            for keywords in (CONTEXT_KEYWORDS[kind], "")
        ]
    for kind in ("phone", "national_id"):
        specs += [
            (kind, template, CONTEXT_KEYWORDS["other"], False)
            for template in _DISTINCTIVE_TEMPLATES[kind]
        ]
    for kind, templates in _AMBIGUOUS_TEMPLATES.items():
        contexts = (
            (CONTEXT_KEYWORDS[kind], True),
            (CONTEXT_KEYWORDS["other"], False),
            ("", False),
        )
        specs += [
            (kind, template, *context) for template in templates for context in contexts
        ]
    all_keywords = " ".join(CONTEXT_KEYWORDS.values())
    specs += [
        ("", template, keywords, False)
        for template in _NON_PII_TEMPLATES
        for keywords in (all_keywords, "")
    ]
    specs = [(*spec, False) for spec in specs]
    for kind, templates in _FIXED_TEMPLATES.items():
        specs += [
            (kind, template, keywords, True, True)
            for template in templates
            for keywords in (CONTEXT_KEYWORDS[kind], "")
        ]

    def choose_by_hash(options: str, salt: str) -> str:
        return f"{options}[int(pmod(xxhash64(shape, cues, draw, {salt}), size({options})))]"

    alphabets_sql = (
        "map('#', '0123456789', '?', 'abcdefghiklmnoprstuvw', '*', '0123456789abcdef')"
    )
    char_sql = choose_by_hash(
        f"split(coalesce({alphabets_sql}[mark], mark), '')", "place"
    )
    rendered_chars_sql = (
        f"transform(split(replace(shape, '!'), ''), (mark, place) -> {char_sql})"
    )
    check_digit_sql = (
        f"filter(sequence(0, 9), last -> {luhn_check_sql('concat(drawn, last)')})[0]"
    )
    prefix_sql = choose_by_hash(
        "array('', 'See ', 'and then the ', 'It was 12 or so. ', 'Note\\n')", "'a'"
    )
    keyword_sql = choose_by_hash("split(cues, ' ')", "'b'")
    separator_sql = choose_by_hash(
        "array(' ', ': ', ' is ', ' no. ', ' us on ')", "'c'"
    )
    suffix_sql = choose_by_hash(
        "array('', '.', ', thanks', ' today', '\\nNext', '!!')", "'d'"
    )
    number_before_sql = choose_by_hash("array('', '', '12 ', '3.5 ', '2024 ')", "'e'")
    number_after_sql = choose_by_hash("array('', '', ' 12/29', ' 350', ' 2029')", "'f'")
    schema = (
        "kind: string, shape: string, cues: string, personal: boolean, crowded: boolean"
    )
    span_sql = "named_struct('kind', kind, 'start', length(lead), 'end', length(lead || value))"
    return (
        create_literal_df(spark, specs, schema)
        .withColumn("draw", explode(sequence(lit(1), lit(examples_per_spec))))
        .selectExpr("*", f"array_join({rendered_chars_sql}, '') AS drawn")
        .selectExpr(
            "*",
            f"drawn || if(endswith(shape, '!'), string({check_digit_sql}), '') AS value",
            f"""{prefix_sql} || if(cues = '', '', {keyword_sql} || {separator_sql})
                || if(crowded, {number_before_sql}, '') AS lead""",
        )
        .selectExpr(
            f"lead || value || if(crowded, {number_after_sql}, '') || {suffix_sql} AS text",
            f"if(personal, array({span_sql}), array()) AS spans",
        )
    )
